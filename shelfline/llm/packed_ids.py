"""Token ids in as few bits as the vocabulary needs, with random access.

A packed segment holds the ids of consecutive documents::

    magic "IDS1" | bits per id | ids per block | ids | blocks | block offsets | blocks

All header fields after the magic are little-endian unsigned 64-bit integers, and
offsets count bytes from the first block. A block holds its ids least significant
bit first without gaps, so any block unpacks on its own in a few array operations.

A dataset is a folder of such segments as rows of a Parquet table, so any file
system Spark can write works and a task that is run again replaces its own output.
Segments are in ascending document order: ``part`` then ``segment``. ``start`` is the
number of ids before a segment in its part, and ``doc_ends`` the end of each document
in the segment. A document is never split; one longer than a segment has its own.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.batches import limit_text_batches
from shelfline.llm.tokens import default_tokenizer, encoder
from shelfline.operators.shared_tables import new_folder
from shelfline.sources.tables import read_table

IDS_PER_BLOCK = 4096
IDS_PER_SEGMENT = 1 << 19
_MAGIC = b"IDS1"

SEGMENTS = (
    "part int, segment int, start long, n_ids long, doc_ids array<long>, doc_ends array<long>,"
    " ids binary"
)


def bits_needed(largest_id: int) -> int:
    return max(1, int(largest_id).bit_length())


def _pack_bits(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):  # whole bytes: the same layout as plain integers
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits].ravel(), bitorder="little").tobytes()


def _unpack_bits(raw: bytes, n: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(raw, f"<u{bits // 8}", n).astype("<u4")
    each = np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little", count=n * bits)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :bits] = each.reshape(n, bits)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def pack(ids: np.ndarray, bits: int, per_block: int = IDS_PER_BLOCK) -> bytes:
    """A segment of ``ids``; each id must fit in ``bits``."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    blocks = [_pack_bits(ids[i : i + per_block], bits) for i in range(0, len(ids), per_block)]
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    head = struct.pack("<4s4Q", _MAGIC, bits, per_block, len(ids), len(blocks))
    return b"".join([head, offsets.tobytes(), *blocks])


def unpack(segment: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a segment; only the blocks that hold them are read."""
    magic, bits, per_block, n, blocks = struct.unpack_from("<4s4Q", segment)
    if magic != _MAGIC:
        raise ValueError("not a packed id segment")
    end = n if end is None else min(end, n)
    if start >= end:
        return np.zeros(0, "<u4")
    offsets = np.frombuffer(segment, "<u8", blocks + 1, 36)
    first, last = start // per_block, (end - 1) // per_block
    base = 36 + 8 * (blocks + 1)
    if per_block * bits % 8 == 0:  # full blocks follow each other without padding
        held = min(n, (last + 1) * per_block) - first * per_block
        raw = memoryview(segment)[base + int(offsets[first]) : base + int(offsets[last + 1])]
        ids = _unpack_bits(raw, held, bits)
    else:
        ids = np.concatenate([
            _unpack_bits(
                memoryview(segment)[base + int(offsets[b]) : base + int(offsets[b + 1])],
                min(per_block, n - b * per_block),
                bits,
            )
            for b in range(first, last + 1)
        ])
    return ids[start - first * per_block : end - first * per_block]


def write_packed_ids(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize every text, append ``end_id`` and write packed segments to ``path``.

    Documents are stored in ascending id order; equal ids keep the order of their
    texts. A null text counts as empty and holds only ``end_id``; an empty table
    gives an empty dataset. Other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        bits = bits_needed(max(encode.tokenizer.get_vocab_size() - 1, end_id))
        end = np.array([end_id], "<u4").tobytes()
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        names, sizes, raw, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(raw), "<u4")
            row = {
                "part": part, "segment": segment, "start": start, "n_ids": len(ids),
                "doc_ids": list(names), "doc_ends": np.cumsum(sizes).tolist(), "ids": pack(ids, bits),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1).to_pylist())):
                names.append(doc)
                sizes.append(len(ids) // 4 + 1)
                raw += [ids, end]
                held += sizes[-1]
                if held >= IDS_PER_SEGMENT:
                    yield flush()
                    segment, start, held = segment + 1, start + held, 0
                    names, sizes, raw = [], [], []
        if names:
            yield flush()

    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("ids", pa.binary()),
    ])
    limit_text_batches(docs.sparkSession)
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("txt"))
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "txt")
    )
    # The ids hardly compress further, and reading them back is faster without.
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "lz4_raw").parquet(path)


def read_packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document of a packed dataset.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of
    all documents before this one in the dataset.
    """
    table = spark.read.schema(SEGMENTS).parquet(path)
    # One row per part: as many as the writing job had tasks.
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    before, total = {}, 0
    for part, n in sorted(map(tuple, sizes)):
        before[part] = total
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ids"]).tobytes()
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + before[row["part"]] + row["start"]),
                        pa.array(ends - starts),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return table.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_id_range(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of the whole dataset, from the segments that hold them."""
    table = spark.read.schema(SEGMENTS).parquet(path)
    sizes = sorted(map(tuple, table.groupBy("part").agg(F.sum("n_ids")).collect()))
    found, total = [], 0
    for part, n in sizes:
        a, b = start - total, end - total
        if b > 0 and a < n:
            rows = table.where(
                (F.col("part") == part) & (F.col("start") < b) & (F.col("start") + F.col("n_ids") > a)
            ).select("start", "ids").orderBy("start")
            for s, raw in rows.toLocalIterator():
                found.append(unpack(bytes(raw), max(0, a - s), b - s))
        total += n
    return np.concatenate(found) if found else np.zeros(0, "<u4")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as packed ids, read them back and describe each one."""
    path = new_folder(spark, "packed-ids")
    write_packed_ids(read_table(spark, source_dir, "documents"), path, default_tokenizer(), end_id=2)
    return read_packed_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
