"""Near-duplicate documents by b-bit MinHash over word shingles.

1. One pass over the texts gives each document the fingerprint of its shingle set,
   its minima in bands, and the low bits of all minima packed into a few integers.
   Documents with equal sets form a class, and one of each class goes on.
2. Documents that agree on a whole band share a bucket. In each bucket all others are
   compared with one document only: the one that shares most buckets with others,
   which in a group of copies is the text they were made from. So a group of any size
   costs one comparison for each member, not one for each pair.
3. The packed bits estimate a pair's similarity: the share of positions that agree,
   less what agrees by chance. Pairs far below the threshold are left there; the rest
   are confirmed on their full shingle sets.
4. Documents of a bucket that are not connected by then may still be linked to each
   other. Two of them share at most what both share with the bucket's leader, and the
   shingles outside it that both have; pairs for which that is too little are left out,
   the others are compared. So no link is lost that would connect two groups.

With 40 bands of 5 minima, two documents at the threshold of 0.75 share no bucket with
probability 2e-5, and the estimate drops such a pair with probability below 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.llm.batches import limit_text_batches
from shelfline.operators.graph import linked_components
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 40
ROWS = 5
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, and integers that hold one such bit of all minima.
LOW_BITS = 2
LONGS = -(-MINIMA // 64)
#: An estimate this far below the threshold (five standard deviations) rules a pair out.
ESTIMATE_MARGIN = 0.2

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, MINIMA, np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are split at ASCII white space, with A to Z in lower case. A text with fewer
    words than ``size`` has one shingle of all its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = joined * _MIX + each[k : k + n]
    return np.unique(_mixed(joined))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):
        each = _FACTORS[:, None] * x[None, i : i + 2048] + _SHIFTS[:, None]
        np.minimum(found, each.min(axis=1), out=found)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in found.reshape(BANDS, ROWS).T:
        key = _mixed(key * _MIX + column)
    return key.view(np.int64)


def packed_bits(found: np.ndarray) -> np.ndarray:
    """Bit 0 of all minima, then bit 1, and so on, each filled up to whole integers."""
    planes = np.zeros((LOW_BITS, LONGS * 64), np.uint8)
    for b in range(LOW_BITS):
        planes[b, :MINIMA] = (found >> np.uint32(b)) & np.uint32(1)
    return np.packbits(planes, axis=1).view(np.int64).ravel()


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed bits, corrected for minima whose low bits agree by chance."""
    differ = F.lit(0)
    for i in range(LONGS):
        word = F.lit(0).cast("long")
        for p in range(LOW_BITS):
            word = word.bitwiseOR(a[p * LONGS + i].bitwiseXOR(b[p * LONGS + i]))
        differ = differ + F.bit_count(word)
    chance = 2.0**-LOW_BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


_PRINTS = "id long, n_shingles long, set_key binary, bits array<long>, keys array<long>"


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that few texts at a time are Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sizes, sets, bits, keys = [], [], [], []
        for text in batch.column(1).to_pylist():
            found = shingle_set(text)
            sizes.append(len(found))
            low = minima(found) if len(found) else None
            sets.append(None if low is None else xxhash.xxh3_128_digest(found.tobytes()))
            bits.append(None if low is None else packed_bits(low))
            keys.append(None if low is None else band_keys(low))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(bits, longs), pa.array(keys, longs)],
            names=["id", "n_shingles", "set_key", "bits", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [shingle_set(t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])


@F.pandas_udf(T.BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def similar(x: bytes, y: bytes) -> bool:
        p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        small, large = sorted((len(p), len(q)))
        if 100 * small < MIN_PERCENT * large:
            return False
        both = np.concatenate([p, q])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= MIN_PERCENT * (len(p) + len(q) - shared)

    return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(T.StructType().add("shared", "long").add("own", T.ArrayType(T.LongType())))
def _beside(leader: pd.Series, other: pd.Series) -> pd.DataFrame:
    """How many shingles a set shares with its leader's, and the shingles that it has alone."""
    shared, own = [], []
    for x, y in zip(leader, other):
        each = np.frombuffer(y, np.uint64)
        both = np.isin(each, np.frombuffer(x, np.uint64), assume_unique=True)
        shared.append(int(both.sum()))
        own.append(each[~both].view(np.int64))
    return pd.DataFrame({"shared": shared, "own": own})


def _shares_with_leader(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """(leader, id, n, shared, own) for documents that are not connected to all of their bucket.

    ``n`` is the size of the document's set and ``shared`` what it has in common with the
    leader's. Of the rest, ``own`` keeps the shingles that another group has as well.
    """
    pairs = apart.select("leader", "id", "grp").distinct()
    both = pairs.join(sets.toDF("id", "set"), "id").join(sets.toDF("leader", "leader_set"), "leader")
    both = both.select("leader", "id", "grp", _beside("leader_set", "set").alias("v"))
    both = stored(both.select("leader", "id", "grp", "v.shared", "v.own"), "shares-with-leader")
    own = both.select("leader", "id", "grp", F.explode("own").alias("shingle"))
    met = own.groupBy("leader", "shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    own = own.join(met.select("leader", "shingle"), ["leader", "shingle"])
    own = own.groupBy("leader", "id").agg(F.collect_set("shingle").alias("met"))
    n = F.col("shared") + F.size("own")
    return both.join(own, ["leader", "id"], "left").select(
        "leader", "id", n.alias("n"), "shared", F.coalesce("met", F.array().cast("array<long>")).alias("own")
    )


def _may_link(a: str, b: str) -> Column:
    """Whether two documents of a bucket can share enough, from what each shares with its leader."""
    most = F.least(f"shared_{a}", f"shared_{b}") + F.size(F.array_intersect(f"own_{a}", f"own_{b}"))
    return (100 + MIN_PERCENT) * most >= MIN_PERCENT * (F.col(f"n_{a}") + F.col(f"n_{b}"))


def _close(a: str, b: str) -> Column:
    """Whether packed bits leave it possible that two documents are linked."""
    return estimated_similarity(F.col(a), F.col(b)) >= MIN_PERCENT / 100 - ESTIMATE_MARGIN


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(_linked("set_a", "set_b")).select("a", "b")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked at a Jaccard similarity of 0.75 or more between their sets of
    5-word shingles; ``component_id`` is the smallest id that links lead to, and the
    document with that id is kept. A null text, or one without words, is linked with
    nothing. Rows that share an id count as one document in the links.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("txt"))
    prints = stored(texts.mapInArrow(_fingerprints, _PRINTS), "fingerprints")
    classes = prints.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"))
    classes = stored(classes, "shingle-classes")
    single = prints.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    each = single.select("id", F.explode("keys").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(each.join(shared, "key"), "bucket-members")
    score = members.groupBy("id").agg(F.sum("n").alias("score"))
    leaders = (
        members.join(score, "id")
        .groupBy("key")
        .agg(F.max(F.struct("score", (-F.col("id")).alias("id"))).alias("top"))
        .select("key", (-F.col("top.id")).alias("leader"))
    )
    led = stored(members.select("key", "id").join(leaders, "key"), "bucket-leaders")

    chosen = score.select("id")
    bits = single.join(chosen, "id", "left_semi").select("id", "bits")
    sets = stored(texts.join(chosen, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "shingle-sets")
    first = led.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    close = (
        first.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b").where(_close("bits_a", "bits_b"))
    )
    links = stored(_confirmed(close.select("a", "b"), sets), "links")
    groups = stored(linked_components(links, "a", "b"), "groups")

    # What is still apart in a bucket: everything outside its largest group meets all others.
    apart = led.join(groups.toDF("id", "grp"), "id", "left").withColumn("grp", F.coalesce("grp", "id"))
    largest = (
        apart.groupBy("key", "grp").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "grp")).alias("top"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("key", F.col("top.grp").alias("largest"))
    )
    apart = stored(apart.join(largest, "key").where("id != leader"), "apart")
    sides = apart.join(_shares_with_leader(apart, sets), ["leader", "id"]).join(bits, "id")
    sides = stored(sides.select("key", "id", "grp", "largest", "n", "shared", "own", "bits"), "apart")
    names = ["id", "grp", "n", "shared", "own", "bits"]
    outside = sides.where("grp != largest").select("key", *(F.col(c).alias(f"{c}_x") for c in names))
    others = sides.select("key", *(F.col(c).alias(f"{c}_y") for c in names))
    near = (
        (outside["key"] == others["key"]) & (F.col("grp_x") != F.col("grp_y"))
        & _close("bits_x", "bits_y") & _may_link("x", "y")
    )
    rest = outside.join(others, near)
    rest = rest.select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()
    more = stored(_confirmed(rest, sets), "links")
    if not more.isEmpty():
        groups = stored(linked_components(groups.toDF("a", "b").union(more), "a", "b"), "groups")

    named = (
        classes.join(groups.toDF("first", "grp"), "first", "left")
        .select("set_key", F.coalesce("grp", "first").alias("component_id"))
    )
    found = prints.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return duplicate_groups(read_table(spark, source_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents of which no copy with a smaller id exists, with their own columns."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept.distinct(), F.col("doc_id") == F.col("_kept"), "left_semi")
