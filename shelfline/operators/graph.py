"""Graph operators on DataFrames: connected components and co-occurrence pairs.

Components come from alternating star contractions: every node hands its larger
neighbours to the smallest node it sees, so long chains halve each round and the
number of rounds grows with the logarithm of the longest chain. Each round is two
aggregations with map-side reduction and two joins whose hot keys adaptive
execution splits. Edges are written to the shared checkpoint folder every round,
so lineage stays short and a lost executor costs one round, not all of them.

Co-occurrence pairs come from a join on the shared key. A key with very many
items (a reviewer of thousands of products) is salted: its items are spread
over several tasks on one side and replicated on the other, so no single task
builds all of that key's pairs, and pair counts are combined map-side. Where
items must share two keys or more, they meet in couples of keys, as most items
that share a frequent key share no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.shared_tables import stored


def _hand_to_smallest(neighbours: DataFrame) -> DataFrame:
    """For rows (a, b), b a neighbour of a: the rows with the smallest neighbour of a."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m"))
    return neighbours.join(smallest, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def linked_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest reachable node.

    ``edges`` holds undirected links between values of one type. Links of a node
    to itself, repeated links and links with a null end are allowed; a node whose
    only link is to itself is its own component, and a null end is no node.
    """
    pairs = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).where(
        F.col("_l").isNotNull() & F.col("_r").isNotNull()
    )
    # Rows (a, b) with a >= b; (a, a) keeps a node that has no other link.
    current = stored(
        pairs.select(F.greatest("_l", "_r").alias("a"), F.least("_l", "_r").alias("b")).distinct(),
        "component-edges",
    )
    before = _state(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hand_to_smallest(both).where("b >= a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
        large = large.distinct()
        handed = _hand_to_smallest(large)
        small = handed.select("a", F.col("m").alias("b")).union(
            handed.select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        current = stored(small.distinct(), "component-edges")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def connected_components(edges: DataFrame, item: str, key: str) -> DataFrame:
    """(item, component) where component is the smallest item linked to it.

    ``edges`` holds (item, key) pairs; two items are linked when they share
    a key, directly or through other items. Every item of ``edges`` appears.
    """
    pairs = edges.select(F.col(item).alias("_item"), F.col(key).alias("_key"))
    smallest = pairs.groupBy("_key").agg(F.min("_item").alias("_first"))
    links = pairs.join(smallest, "_key")
    found = linked_components(links, "_item", "_first")
    return found.select(F.col("node").alias(item), "component")


def _together(left: DataFrame, right: DataFrame, items_per_task: int) -> DataFrame:
    """(_a, _b, _n): items of two sides with the number of keys that they share, each pair once.

    Both have (_item, _key, _few). Items with few keys on the right are met by all with many on the left.
    """
    degree = right.groupBy("_key").agg(F.count(F.lit(1)).alias("_deg")).where("_deg > 1")
    salts = F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(items_per_task))).cast("int")
    spread = left.join(degree, "_key").select(
        "_key", F.col("_item").alias("_a"), F.col("_few").alias("_few_a"),
        F.pmod(F.xxhash64("_item"), salts).cast("int").alias("_salt"),
    )
    copied = right.join(degree, "_key").select(
        "_key", F.col("_item").alias("_b"), F.col("_few").alias("_few_b"),
        F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt"),
    )
    joined = spread.join(copied, ["_key", "_salt"]).where("_a < _b OR (_few_b AND NOT _few_a)")
    return joined.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))


def _couples(item_keys: DataFrame) -> DataFrame:
    """(_item, _key) with each two keys of an item as one key."""
    own = item_keys.groupBy("_item").agg(F.array_sort(F.collect_list("_key")).alias("_keys"))
    couples = F.expr("""flatten(transform(_keys, (x, i) ->
        transform(slice(_keys, i + 2, size(_keys)), y -> struct(x, y))))""")
    return own.select("_item", F.explode(couples).alias("_key"))


def co_occurring_pairs(
    pairs: DataFrame, item: str, key: str, min_shared: int, items_per_task: int = 2000, few_keys: int = 40
) -> DataFrame:
    """(item_a, item_b, shared): item pairs (item_a < item_b) sharing at least
    ``min_shared`` keys.

    ``pairs`` holds (item, key); duplicates are removed first. Items with more than
    ``few_keys`` keys have too many couples of them and meet in single keys.
    """
    p = pairs.select(F.col(item).alias("_item"), F.col(key).alias("_key")).distinct()
    if min_shared < 2:
        p = stored(p.withColumn("_few", F.lit(True)), "item-keys")
        counts = _together(p, p, items_per_task).withColumnRenamed("_n", "shared")
    else:
        p = stored(p, "item-keys")
        keys = p.groupBy("_key").agg(F.count(F.lit(1)).alias("_deg")).where("_deg > 1")
        keys = stored(keys.select("_key", F.monotonically_increasing_id().alias("_id")), "shared-keys")
        p = p.join(keys, "_key").select("_item", F.col("_id").alias("_key"))
        sizes = p.groupBy("_item").agg((F.count(F.lit(1)) <= few_keys).alias("_few"))
        p = stored(p.join(sizes, "_item"), "numbered-keys")
        met = stored(_couples(p.where("_few")).withColumn("_few", F.lit(True)), "key-couples")
        # Items with n keys in common share n * (n - 1) / 2 couples of them.
        common = ((1 + F.sqrt(1 + 8 * F.col("_n"))) / 2).cast("long")
        counts = (
            _together(met, met, items_per_task).select("_a", "_b", common.alias("shared"))
            .union(_together(p.where("NOT _few"), p, items_per_task))
            .toDF("_a", "_b", "shared")
        )
    return counts.where(F.col("shared") >= min_shared).select(
        F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"), "shared"
    )
