"""Review texts and complaint phrases against worked-out rows and a plain Python version; all rows are made up."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from edge_feed import edge_feed, edge_rows

from shelfline.plans.review_texts import build_complaint_phrases, build_review_corpus
from shelfline.plans.staging import stage_listing_lines


def feed_of(spark, lines: list[dict]):
    """Feed lines that hold only the given cells."""
    blank = {c: None for c in edge_rows()[0]}
    landing = {c: edge_rows()[0][c] for c in ("feed_file", "landed_at")}
    return edge_feed(spark, [{**blank, **landing, "source_row_id": i, "product_id": "P", **line} for i, line in enumerate(lines, 1)])


def test_each_review_gets_its_own_text(spark):
    lines = [
        # One review owns all of its text, but its title must be one item.
        {"review_id": "a", "user_id": "u1", "review_title": "Good, really", "review_content": "fine,but loud, too"},
        # A comma before white space is prose.
        {"review_id": "b, c ", "user_id": "u2", "review_title": "B,C", "review_content": "slow, but ok,nice"},
        # So is one before another comma or the end, if the plain reading does not fit.
        {"review_id": "d,e", "user_id": "u4,u5,u6", "review_title": "one,two,three", "review_content": "hm,,well,"},
        # Blank ids and empty items keep their places.
        {"review_id": "f,,g", "user_id": ",x,u7", "review_title": ",skipped,G", "review_content": " F ,skipped,"},
        # Later lines fill in only what is missing.
        {"review_id": "g,a", "user_id": "late,late", "review_title": "later,later", "review_content": "G text,later"},
        {"review_id": "h", "user_id": None, "review_title": None, "review_content": None},
        {"review_id": "i", "product_id": None, "review_content": "no product"},
        {"review_id": None, "review_content": "no review"},
    ]
    expected = {
        ("a", "u1", "Good, really", "fine,but loud, too"),
        ("b", "u2", "B", "slow, but ok"),
        ("c", None, "C", "nice"),
        ("d", "u4", None, "hm,"),
        ("e", "u5", None, "well,"),
        ("f", None, None, "F"),
        ("g", "u7", "G", "G text"),
        ("h", None, None, None),
    }
    corpus = build_review_corpus(stage_listing_lines(feed_of(spark, lines)))
    assert set(map(tuple, corpus.collect())) == expected
    repeated = build_review_corpus(stage_listing_lines(feed_of(spark, lines + lines)))
    assert sorted(map(str, repeated.collect())) == sorted(map(str, corpus.collect()))


def complaints(ratings, reviewed, tops, corpus, top):
    """The same report with exact fractions."""
    texts = {r: t for r, t in corpus if t is not None}
    said = {}
    for product, review in reviewed:
        if review in texts and ratings[product] is not None and 0 <= ratings[product] <= 5:
            found = re.finditer(r"(?<![^\W_])(?=([^\W_]+)\s+([^\W_]+))", texts[review])
            said.setdefault(product, set()).update(f"{m[1]} {m[2]}".lower() for m in found)
    report = []
    for category in {c for _, c in tops}:
        rated = {p: Fraction(str(ratings[p])) for p, c in tops if c == category and p in said}
        mean = sum(rated.values()) / len(rated) if rated else 0
        gaps = {}
        for p, rating in rated.items():
            for phrase in said[p]:
                gaps.setdefault(phrase, []).append(mean - rating)
        worst = sorted((-sum(g), phrase, len(g)) for phrase, g in gaps.items() if sum(g) > 0)[:top]
        report += [(category, n, phrase, count, float(-gap)) for n, (gap, phrase, count) in enumerate(worst, 1)]
    return sorted(report)


def test_complaint_phrases_match_exact_fractions(spark):
    rnd = random.Random(5)
    words = ["Bad", "smell", "ÄRGER", "2", "x", "is", "it's", "well-made", "ok,", "bad\n", "_"]
    corpus = [(f"r{i}", " ".join(rnd.choices(words, k=rnd.randint(0, 8)))) for i in range(60)] + [("none", None), ("r60", "")]
    ratings = {f"p{i}": rnd.choice([1.1, 2.3, 3.7, 4.2, 4.9, 5.0]) for i in range(25)} | {"p25": None, "p26": 5.1, "p27": -1.0}
    reviewed = [(rnd.choice(sorted(ratings)), rnd.choice(corpus)[0]) for _ in range(120)] + [("p0", None)]
    tops = sorted({(p, rnd.choice("AB")) for p in ratings for _ in range(2)})
    # Every product of this category says the same, so nothing falls short.
    ratings |= {"q1": 1.1, "q2": 2.2, "q3": 3.4}
    corpus += [("same", "just the same")]
    reviewed += [(q, "same") for q in ("q1", "q2", "q3")] * 2
    tops += [(q, "C") for q in ("q1", "q2", "q3")]
    got = build_complaint_phrases(
        spark.createDataFrame(list(ratings.items()), "product_id string, rating double"),
        spark.createDataFrame(reviewed, "product_id string, review_id string"),
        spark.createDataFrame(tops, "product_id string, top_category string"),
        spark.createDataFrame(corpus, "review_id string, text string"),
        top=12,
    )
    got, expected = sorted(map(tuple, got.collect())), complaints(ratings, reviewed, tops, corpus, 12)
    assert [row[:4] for row in got] == [row[:4] for row in expected] and len(got) == 24
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(got, expected))
