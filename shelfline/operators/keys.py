"""Row selection per key and dense surrogate keys, both shuffle-friendly.

``best_row_per_key`` keeps the best whole row of every key with an
aggregation (``max_by``) instead of a window, so rows are reduced map-side
before the shuffle; a key that holds a third of all rows is still reduced in
parallel on every input partition.

``dense_index`` numbers rows 1..N in a total order without sending all rows
to one task: rows are range-partitioned on the order, numbered inside each
partition, and a prefix sum over the (few) per-partition counts gives every
partition its offset.

``prefix_offsets`` does the same for weighted rows on a narrow table (an id
and a weight), so wide rows can be numbered after a join on the id instead of
being range-shuffled themselves.

``with_offsets`` and ``with_mark`` join wide rows with a narrow table about them, by row
number, and leave the wide rows where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import checkpoint_dir
from shelfline.operators.shared_tables import stored

# Bits of ``monotonically_increasing_id`` that hold the row's position inside
# its partition; the partition index sits above them.
_MONO_POSITION_BITS = 33

# Row numbers that differ only in these last bits are neighbours and share one packed row.
_NEIGHBOUR_BITS = 8


def highest_first_nulls_last(count_col: str, tiebreak_smallest: str) -> Column:
    """Rank struct: higher ``count_col`` wins, null loses to any number, and
    equal counts go to the smaller ``tiebreak_smallest``."""
    c = F.col(count_col)
    return F.struct(
        c.isNotNull().alias("_has"),
        c.alias("_count"),
        (-F.col(tiebreak_smallest)).alias("_tiebreak"),
    )


def best_row_per_key(
    df: DataFrame, keys: Sequence[str], rank: Column, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` is largest.

    ``rank`` must be a total order within a key (end it with a unique column)
    so the winner does not depend on partitioning.
    """
    keep = [c for c in (keep or df.columns) if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*keep), rank).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])


def dense_index(
    df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order.

    The numbered rows are checkpointed to the shared checkpoint folder, so the
    numbering is fixed once and survives lost executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution may merge small neighbouring
    # ranges; merged partitions are still contiguous and in order.
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ).sortWithinPartitions(*order)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _MONO_POSITION_BITS)
    # ``offsets`` has one row per range partition, a size fixed by ``n``.
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + position + F.lit(1)
    )
    return numbered.drop("_part", "_mono", "_offset")


def prefix_offsets(
    df: DataFrame, order: str, weight: str, name: str, partitions: int | None = None
) -> DataFrame:
    """(order, name) where ``name`` is the sum of ``weight`` over all rows with a
    smaller ``order`` value; ``order`` must be unique.

    Only the two columns are shuffled. The range-partitioned pairs are
    checkpointed so partition numbers are fixed before the running sums.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(order, weight)
        .repartitionByRange(n, order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        order, "_part", F.coalesce(F.sum(weight).over(within), F.lit(0)).alias("_before")
    )
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, a size fixed by ``n``.
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_total").over(before_part), F.lit(0)).alias("_offset")
    )
    return local.join(F.broadcast(offsets), "_part").select(
        order, (F.col("_offset") + F.col("_before")).cast("long").alias(name)
    )


def _group(number: str) -> Column:
    """The neighbours that a row number belongs to."""
    return F.shiftright(F.col(number).cast("long"), _NEIGHBOUR_BITS)


def _place(number: str) -> Column:
    """A row number's place among its neighbours."""
    return F.col(number).cast("long").bitwiseAND(F.lit((1 << _NEIGHBOUR_BITS) - 1)).cast("short")


def with_offsets(rows: DataFrame, offsets: DataFrame, number: str, name: str) -> DataFrame:
    """``rows`` joined with ``offsets`` (number, name) on the row number, which is unique.

    Neighbours are packed into one row that holds the steps from each offset to the next,
    a few bytes for a row. So small a table is sent to the rows instead of shuffling them.
    """
    pairs = F.array_sort(F.collect_list(F.struct(_place(number).alias("at"), F.col(name).alias("value"))))
    packed = offsets.groupBy(_group(number).alias("_group")).agg(pairs.alias("_pairs"))
    values = F.col("_pairs.value")
    packed = packed.select(
        "_group",
        F.get(values, F.lit(0)).alias("_first"),
        F.col("_pairs.at").alias("_places"),
        F.transform(values, lambda v, i: (v - F.get(values, F.greatest(i - 1, F.lit(0)))).cast("int")).alias("_steps"),
    )
    found = rows.withColumn("_group", _group(number)).join(F.broadcast(packed), "_group")
    found = found.withColumn("_at", F.array_position("_places", _place(number)).cast("int")).where("_at > 0")
    moved = F.aggregate(F.slice("_steps", F.lit(1), F.col("_at")), F.lit(0), lambda total, step: total + step)
    return found.withColumn(name, F.col("_first") + moved).select(*rows.columns, name)


def with_mark(rows: DataFrame, marked: DataFrame, number: str, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: whether ``marked`` has their row number.

    The marked numbers are packed like those of :func:`with_offsets`.
    """
    packed = marked.groupBy(_group(number).alias("_group")).agg(F.array_sort(F.collect_set(_place(number))).alias("_places"))
    found = rows.withColumn("_group", _group(number)).join(stored(packed, "packed-marks"), "_group", "left")
    mark = F.coalesce(F.array_contains("_places", _place(number)), F.lit(False))
    return found.select(*rows.columns, mark.alias(name))
