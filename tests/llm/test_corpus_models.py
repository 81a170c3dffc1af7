"""Near-duplicate groups against brute force, and text models on held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from shelfline.llm import graded_quality, near_duplicates, toxicity

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so", "wa") for b in ("ban", "dor", "fel", "gis", "hum", "jat", "kop")]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def edited(words: list[str], edits: int, seed: int) -> str:
    r, out = random.Random(seed), [*words]
    for _ in range(edits):
        out[r.randrange(len(out))] = f"new{r.randrange(10**6)}"
    return " ".join(out)


def test_groups_equal_brute_force(spark):
    base = prose(120, 1)
    texts = [edited(base, k % 9, k) for k in range(120)] + [" ".join(prose(60, 100 + k)) for k in range(40)]
    texts += [texts[3], texts[3].upper(), "a b c", "A  b\nc", "a b", None, "", " \n"]
    docs = spark.createDataFrame([(7 * i % 1009, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long")
    sets = {}
    for i, text, _ in docs.collect():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (group[r.doc_id] == r.doc_id) for r in rows)
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_texts_far_from_the_common_original_keep_their_links(spark):
    base, r = prose(200, 5), random.Random(6)
    near = [edited(base, 2, k) for k in range(60)]
    # Made-up branches: each has a passage of its own, so most are linked to each other only.
    branches = [base[:160] + [f"branch{b}x{i}" for i in range(40)] for b in range(4)]
    far = [edited(b, r.randrange(5), 100 + k) for k, b in enumerate(branches * 8)]
    shorter = [" ".join(base[: 200 - 3 * k]) for k in range(20)]
    texts = near + far + shorter
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group))


def test_estimate_corrects_for_chance_matches(spark):
    a, b = prose(400, 1), prose(400, 2)
    texts = [" ".join(a), edited(a, 8, 3), " ".join(b)]
    bits = [near_duplicates.packed_bits(near_duplicates.minima(near_duplicates.shingle_set(t))).tolist() for t in texts]
    df = spark.createDataFrame([(bits[0], bits[1], bits[2])], "a array<long>, b array<long>, c array<long>")
    near, far = df.select(
        near_duplicates.estimated_similarity(df.a, df.b), near_duplicates.estimated_similarity(df.a, df.c)
    ).first()
    x, y = (set(near_duplicates.shingle_set(t).tolist()) for t in texts[:2])
    assert abs(near - len(x & y) / len(x | y)) < 0.15 and abs(far) < 0.15


def test_toxic_texts_are_told_apart_when_held_out(spark):
    bad = ["idiot", "scum", "moron", "trash"]
    rows = []
    for i in range(900):
        words = prose(40, i)
        if i % 5 == 0:
            words[7] = words[21] = bad[i // 5 % 4]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    held_out = [(found[i].is_toxic, bool(x)) for i, _, x in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.97 and not found[5000].is_toxic and len(found) == 902
    assert found[0].insult > found[5].insult


def test_grades_follow_the_share_of_junk_when_held_out(spark):
    rows = []
    for i in range(900):
        grade = i % 3
        words = [w + "***" if k % 4 < 2 - grade else w for k, w in enumerate(prose(40, i))]
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i % 4], "doc_id long, grade int")
    found = {r.doc_id: r for r in graded_quality.graded_documents(docs, ratings, 3).collect()}
    assert np.mean([abs(found[i].expected_grade - g) for i, _, g in rows if i % 4 == 0]) < 0.3
    assert np.mean([found[i].kept == (g >= 1) for i, _, g in rows if i % 4 == 0]) > 0.95
