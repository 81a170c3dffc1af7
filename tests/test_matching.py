from __future__ import annotations

import itertools
import random

from conftest import data_dir

from shelfline.operators.graph import _couples, co_occurring_pairs, connected_components
from shelfline.operators.set_join import _candidates, _meeting, distinct_sets, similar_rows
from shelfline.plans.core import build_dim_product
from shelfline.plans.matching import NAMED_PRODUCT, build_partner_matches
from shelfline.plans.staging import staging_from_tables


def _random_sets(n: int, seed: int = 3):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(60)]
    base = [rnd.sample(vocab, rnd.randint(8, 20)) for _ in range(n // 3)]
    rows = []
    for i in range(n):
        s = list(base[i % len(base)])
        # Perturb copies a little so similarities spread over 0.5..1.
        for _ in range(rnd.randint(0, 3)):
            if rnd.random() < 0.5 and len(s) > 2:
                s.pop(rnd.randrange(len(s)))
            else:
                s.append(rnd.choice(vocab))
        rows.append((f"id{i:04d}", s))
    return rows


def _similarity(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


def test_similar_rows_match_brute_force(spark):
    # Some sets are equal, one is empty, and every set has a word in common.
    rows = [(i, [*items, "everywhere"]) for i, items in _random_sets(240)]
    rows += [(f"copy{i}", rows[0][1][::-1] * 2) for i in range(3)] + [("empty", []), ("null", None)]
    df = spark.createDataFrame(rows, "id string, items array<string>")
    got = {(r.a, r.b): r.similarity for r in similar_rows(df, "id", "items", 0.8, "a", "b").collect()}
    full = [(i, s) for i, s in rows if s]
    pairs = {tuple(sorted((a[0], b[0]))): _similarity(a[1], b[1]) for a, b in itertools.combinations(full, 2)}
    assert got == {k: v for k, v in pairs.items() if v >= 0.8} and len(got) > 50


def test_offers_take_the_most_similar_product(spark):
    columns = "product_id string, product_name string, discounted_price double"
    catalogue = [
        ("p2", "Red USB cable 2m strong", 5.0), ("p1", "strong red usb-cable 2M!", 4.0), ("p3", "Red USB cable 2m", 3.0),
        ("p4", "lamp", None), ("p5", None, 1.0), ("p6", "!!", 1.0),
    ]
    offers = [
        ("o1", "CABLE usb red, strong 2m", 6.0), ("o2", "red usb cable 2m", None), ("o3", "Lamp lamp", 2.0),
        ("o4", "blue usb cable 2m", 1.0), ("o5", None, 1.0), ("o6", "??", 1.0), ("o7", "red usb cable 2m new", 7.5),
    ]
    got = build_partner_matches(spark.createDataFrame(offers, columns), spark.createDataFrame(catalogue, columns))
    assert sorted(map(tuple, got.collect())) == [
        ("o1", "p1", 1.0, 2.0), ("o2", "p3", 1.0, None), ("o3", "p4", 1.0, None), ("o7", "p3", 0.8, 4.5),
    ]


def _components_brute(edges):
    adj = {}
    for item, key in edges:
        adj.setdefault(("i", item), set()).add(("k", key))
        adj.setdefault(("k", key), set()).add(("i", item))
    seen, out = set(), {}
    for node in adj:
        if node in seen or node[0] != "i":
            continue
        stack, comp = [node], []
        seen.add(node)
        while stack:
            cur = stack.pop()
            comp.append(cur)
            for nb in adj[cur]:
                if nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        items = sorted(n[1] for n in comp if n[0] == "i")
        for it in items:
            out[it] = items[0]
    return out


def test_connected_components_match_brute_force(spark):
    rnd = random.Random(7)
    edges = [(f"p{rnd.randint(0, 80):03d}", f"r{rnd.randint(0, 60):03d}") for _ in range(90)]
    # A long chain needs several propagation rounds.
    edges += [(f"c{i:02d}", f"k{i:02d}") for i in range(12)] + [
        (f"c{i + 1:02d}", f"k{i:02d}") for i in range(11)
    ]
    df = spark.createDataFrame(edges, "product_id string, review_id string")
    got = {r.product_id: r.component for r in connected_components(df, "product_id", "review_id").collect()}
    assert got == _components_brute(edges)


def test_co_occurring_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"p{rnd.randint(0, 30):02d}", f"u{rnd.randint(0, 12):02d}") for _ in range(200)]
    # One made-up reviewer of every product, to exercise salting.
    rows += [(f"p{i:02d}", "heavy") for i in range(31)]
    df = spark.createDataFrame(rows, "product_id string, user_id string")
    got = {(r.item_a, r.item_b): r.shared
           for r in co_occurring_pairs(df, "product_id", "user_id", 2, items_per_task=4).collect()}
    users = {}
    for p, u in set(rows):
        users.setdefault(p, set()).add(u)
    exact = {}
    for a, b in itertools.combinations(sorted(users), 2):
        n = len(users[a] & users[b])
        if n >= 2:
            exact[(a, b)] = n
    assert got == exact


def test_items_that_share_one_frequent_key_are_not_paired(spark):
    # Made-up reviewers: one of every product, and two who share products 0 to 2 and 2 to 4.
    users = {i: {"everyone", f"own{i}"} | {u for u, of in (("a", {0, 1, 2}), ("b", {2, 3, 4})) if i in of} for i in range(60)}
    df = spark.createDataFrame([(f"p{i:02d}", u) for i, us in users.items() for u in us], "product_id string, user_id string")
    exact = {(f"p{a:02d}", f"p{b:02d}", 2) for a, b in ((0, 1), (0, 2), (1, 2), (2, 3), (2, 4), (3, 4))}
    for few in (1, 2, 3, 40):  # from all products in single keys to all in couples
        found = co_occurring_pairs(df, "product_id", "user_id", 2, few_keys=few)
        assert {tuple(r) for r in found.collect()} == exact
    one = co_occurring_pairs(df, "product_id", "user_id", 1)
    assert one.count() == 60 * 59 // 2
    assert _couples(df.toDF("_item", "_key")).where("size(array_intersect(array(_key.x, _key.y), array('a', 'b'))) = 0").groupBy("_key").count().where("count > 1").isEmpty()


def test_sets_of_common_elements_are_hardly_compared(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(60), rng.randint(1, 24))) for _ in range(400)]
    sets += [(s | {60 + i % 3}) - {min(s)} if i % 2 else s | {60 + i % 3} for i, s in enumerate(sets[:200]) if len(s) > 4]
    rows = spark.createDataFrame([(i, [str(e) for e in s]) for i, s in enumerate(sets)], "id int, items array<string>")
    similar = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(len(sets)), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert len(similar) > 100
    assert {(r.a, r.b): r.similarity for r in similar_rows(rows, "id", "items", 0.8, "a", "b").collect()} == similar
    distinct = distinct_sets(rows, "items")
    assert _candidates(distinct, distinct, 0.8).count() < 4 * 2 * len(similar)


def test_matching_by_name_leaves_long_texts_out(spark):
    staged = staging_from_tables(spark, data_dir("sf0.001"))
    named = build_dim_product(staged, NAMED_PRODUCT)
    assert "about_product" not in named._jdf.queryExecution().executedPlan().toString()
    assert sorted(named.collect(), key=str) == sorted(build_dim_product(staged).select(*NAMED_PRODUCT).collect(), key=str)


def test_one_table_compared_with_itself_is_shuffled_once(spark, scratch_dir):
    # Made-up signatures: sets 0 and 1 meet in one, set 2 is alone.
    rows = [(0, 5, 31, True, True, 7), (1, 5, 31, True, True, 7), (2, 5, 31, True, True, 8)]
    columns = "number long, size int, sketch long, on_left boolean, on_right boolean, signature long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/signatures")
    pairs = _meeting(spark.read.parquet(f"{scratch_dir}/signatures").hint("merge"), 0.8, True)
    assert sorted(map(tuple, pairs.collect())) == [(0, 1), (1, 0)]
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()
