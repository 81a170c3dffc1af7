"""Pairs of similar sets, found exactly.

Two sets whose Jaccard similarity reaches a threshold share so many elements that they
also share some among the few rarest elements of each. Short sets must meet in up to four such
elements at once, as single words of names are common in a large catalogue; long sets, which have
many more choices of four, in fewer. A sketch of 64 bits then tells most pairs apart that differ
in too much, so hardly any but similar sets are compared in full.

Equal sets are compared as one: callers give each distinct set once, by the id that
:func:`set_id` makes, and look up who has it afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.shared_tables import stored


def set_id(elements: str | Column) -> Column:
    """The same text for equal sets, whatever the order and repetition of their elements."""
    return F.sha2(F.to_json(F.array_sort(F.array_distinct(elements))), 256)


def distinct_sets(rows: DataFrame, elements: str) -> DataFrame:
    """(set_id, elements) for each distinct set that is not empty, stored as it is read often."""
    own = F.array_sort(F.array_distinct(elements))
    named = rows.select(set_id(elements).alias("set_id"), own.alias("elements")).where(F.size("elements") > 0)
    return stored(named.groupBy("set_id").agg(F.first("elements").alias("elements")), "distinct-sets")


#: (elements, misses): sets that may miss so many of their elements must meet in so many of their rarest.
MEETING = ((4, 3), (3, 4), (2, 7))


def _fewest_shared(size: str, threshold: float) -> str:
    """Elements that a set shares with a similar one at least; the margin keeps rounding from asking for one more."""
    return f"cast(ceil({size} * {threshold}D - 1e-9D) as int)"


def _signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """(number, size, sketch, on_left, on_right, signature): hashes of the rarest elements that similar sets have in common.

    A pair meets in as many elements as its longer set asks for, so a set has signatures for
    each length that a partner may have. Elements of one set only are left out.
    """
    sides = ("on_left", "on_right")
    each = sets.select("number", *sides, F.explode("elements").alias("element"))
    # Stored, so that Spark knows how few these are and need not shuffle all elements to meet them.
    spread = stored(each.groupBy("element").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared-elements")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "element")))
    ranked = each.join(spread, "element", "left").groupBy("number", *sides).agg(by_rarity.alias("ranked"))
    cases = " ".join(f"when n - {_fewest_shared('n', threshold)} <= {misses} then {meet}" for meet, misses in MEETING)
    meetings = F.expr(f"""array_distinct(transform(
        sequence(size, cast(floor(size / {threshold}D + 1e-9D) as int)),
        n -> least(case {cases} else 1 end, {_fewest_shared('n', threshold)})))""")
    rarest = F.expr(f"""transform(
        filter(slice(ranked, 1, size - {_fewest_shared('size', threshold)} + meet), r -> r.sets > 1),
        r -> xxhash64(r.element))""")
    choices = F.expr("""aggregate(
        rarest,
        array(struct(0 as n, cast(meet as bigint) as hash)),
        (found, e) -> concat(found, transform(filter(found, c -> c.n < meet), c -> struct(c.n + 1 as n, c.hash ^ e as hash))),
        found -> transform(filter(found, c -> c.n = meet), c -> c.hash))""")
    sketch = F.expr("aggregate(ranked, 0L, (bits, r) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(r.element), 64) as int)))")
    own = ranked.select("number", F.size("ranked").alias("size"), *sides, "ranked", sketch.alias("sketch"))
    kept = ("number", "size", "sketch", *sides)
    short = own.select(*kept, "ranked", F.explode(meetings).alias("meet")).select(*kept, "meet", rarest.alias("rarest"))
    return short.select(*kept, F.explode(choices).alias("signature"))


def _numbered(left: DataFrame, right: DataFrame) -> DataFrame:
    """(number, set_id, elements, on_left, on_right) for each set of two sides; a number takes less room than an id."""
    if left is right:
        sets = left.withColumns({"on_left": F.lit(True), "on_right": F.lit(True)})
    else:
        marked = [side.withColumns({"on_left": F.lit(k == 0), "on_right": F.lit(k == 1)}) for k, side in enumerate((left, right))]
        sets = marked[0].unionByName(marked[1]).groupBy("set_id").agg(
            F.first("elements").alias("elements"), F.bool_or("on_left").alias("on_left"), F.bool_or("on_right").alias("on_right")
        )
    return stored(sets.select(F.monotonically_increasing_id().alias("number"), "*"), "joined-sets")


def _meeting(signatures: DataFrame, threshold: float, one_side: bool) -> DataFrame:
    """(left_number, right_number) of the sets that meet in a signature and may be similar."""

    def side(name: str) -> DataFrame:
        # Without a filter both sides are the same rows, which Spark then shuffles once.
        own = signatures if one_side else signatures.where(f"on_{name}")
        return own.select("signature", *(F.col(c).alias(f"{name}_{c}") for c in ("number", "size", "sketch")))

    longest, shortest = F.greatest("left_size", "right_size"), F.least("left_size", "right_size")
    # Each element that only one of two sets has changes one bit, so no more bits can differ than elements.
    differing = F.bit_count(F.col("left_sketch").bitwiseXOR(F.col("right_sketch")))
    most = (F.col("left_size") + F.col("right_size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    alike = (F.col("left_number") != F.col("right_number")) & (shortest >= longest * threshold - 1e-9) & (differing <= most)
    return side("left").join(side("right"), "signature").where(alike).select("left_number", "right_number").distinct()


def _candidates(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left_set, left_elements, right_set, right_elements) of the different sets that may be similar."""
    sets = _numbered(left, right)
    signatures = stored(_signatures(sets, threshold), "set-signatures")
    # Stored, so that few pairs are sent to the sets instead of shuffling all sets.
    pairs = stored(_meeting(signatures, threshold, left is right), "similar-candidates")
    for name in ("left", "right"):
        own = sets.select(*(F.col(c).alias(f"{name}_{k}") for c, k in (("number", "number"), ("set_id", "set"), ("elements", "elements"))))
        pairs = pairs.join(own, f"{name}_number").drop(f"{name}_number")
    return pairs


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left_set, right_set, similarity) of all pairs with a similarity of ``threshold`` or more.

    Both sides come from :func:`distinct_sets`. A set that is on both sides is similar to
    itself. To compare one table with itself, give it twice and keep the pairs in which
    ``left_set`` is the smaller id.
    """
    shared = F.size(F.array_intersect("left_elements", "right_elements"))
    similarity = shared / (F.size("left_elements") + F.size("right_elements") - shared)
    compared = _candidates(left, right, threshold).select("left_set", "right_set", similarity.alias("similarity"))
    own = left if left is right else left.join(right.select("set_id"), "set_id", "left_semi")
    same = own.select(F.col("set_id").alias("left_set"), F.col("set_id").alias("right_set"), F.lit(1.0).alias("similarity"))
    return compared.where(F.col("similarity") >= threshold).unionByName(same)


def similar_rows(rows: DataFrame, row_id: str, elements: str, threshold: float, left: str, right: str) -> DataFrame:
    """(``left``, ``right``, similarity) of all pairs of rows with similar sets, the smaller id first."""
    rows = stored(rows.select(row_id, elements), "rows-with-sets")
    named = rows.select(row_id, set_id(elements).alias("own"))
    sets = distinct_sets(rows, elements)
    pairs = similar_sets(sets, sets, threshold).where("left_set <= right_set")
    of_a = named.select(F.col(row_id).alias("a"), F.col("own").alias("left_set"))
    of_b = named.select(F.col(row_id).alias("b"), F.col("own").alias("right_set"))
    both = pairs.join(of_a, "left_set").join(of_b, "right_set").where("left_set < right_set OR a < b")
    return both.select(F.least("a", "b").alias(left), F.greatest("a", "b").alias(right), "similarity")
