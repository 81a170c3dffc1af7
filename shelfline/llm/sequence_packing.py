"""Packing of documents into training sequences of a fixed length.

Each piece goes where the sum of squares of the open bins per remaining gap
becomes smallest. That keeps a mix of gaps open, so that later pieces of any
length find a bin they fill exactly.

A task packs the pieces it reads in windows that fit in memory and passes on full
sequences at once. Pieces of sequences that still have a gap are dealt out again,
a window to each task, and packed with those of other tasks, until one window holds
them all. Where the lengths do not fill up, as with many texts of just over half a
sequence, more rounds would not help: once a round leaves more than half of its
tokens, the next one keeps its sequences as they are, gaps included. So the result is
nearly as tight as packing everything at once, while no task ever holds more than one
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.batches import limit_text_batches
from shelfline.llm.tokens import default_tokenizer, encoder
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

SEQUENCE_LENGTH = 4096
#: Tokens that a task packs together; as ids they take four bytes each.
WINDOW_TOKENS = 3_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and how full each bin is.

    Longest first; every length must be between 1 and ``capacity``.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by gap
    count = np.zeros(capacity + 1, np.int64)
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        # Putting n into gap g changes the sum of squares by 2 * (count[g - n] - count[g]) + 2,
        # a new bin by 2 * count[capacity - n] + 1; full bins do not count.
        change = 2 * (count[: capacity + 1 - n] - count[n:]) + 2
        change[0] = 1 - 2 * count[n]
        change[count[n:] == 0] = np.iinfo(np.int64).max
        k = int(change.argmin())
        new = 2 * count[capacity - n] + 1 if n < capacity else 0
        if count[n + k] and change[k] <= new:
            b = open_bins[n + k].pop()
            count[n + k] -= 1
        else:
            b, k = len(fill), capacity - n
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += n
        if k:
            open_bins[k].append(b)
            count[k] += 1
    return bins, offsets, np.array(fill, np.int64)


def _pack_batches(capacity: int, window: int, round_no: int, last: bool):
    """Packs pieces window by window; pieces of bins with a gap keep a null sequence unless last."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = (round_no << 56) | (TaskContext.get().partitionId() << 32)

        def close(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal first_id
            table = pa.Table.from_batches(held).combine_chunks()
            bins, offsets, fill = pack_lengths(table["length"].to_numpy(), capacity)
            done = (fill == capacity)[bins] | last
            table = table.select(["doc_id", "piece", "start", "length", "ids"])
            table = table.append_column("sequence_id", pa.array(bins + first_id, mask=~done))
            table = table.append_column("offset", pa.array(offsets, mask=~done))
            first_id += len(fill)
            yield from table.cast(_SCHEMA).to_batches(max_chunksize=5000)

        held, tokens = [], 0
        for batch in batches:
            held.append(batch)
            tokens += int(batch.column("length").to_numpy().sum())
            if tokens >= window:
                yield from close(held)
                held, tokens = [], 0
        if tokens:
            yield from close(held)

    return packed


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str, text_col: str):
    """Pieces of at most ``length`` ids; only longer documents are cut."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # so many texts at a time as Python objects
                docs, texts = (c.to_pylist() for c in batch.slice(at, 1000).columns)
                rows = []
                for doc, ids in zip(docs, encode.encode(texts)):
                    ids += end
                    for k, a in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[a : a + 4 * length]
                        rows.append((doc, k, a // 4, len(part) // 4, part, None, None))
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA
        )

    chosen = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("txt"))
    return chosen.mapInArrow(pieces, PIECES)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    window_tokens: int = WINDOW_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's pieces with their ids and their place in a sequence.

    Returns (doc_id, piece, start, length, ids, sequence_id, offset): ``start`` is the
    piece's place in its document, ``offset`` its place in the sequence. A document
    is its token ids and ``end_id``; a null or empty text is ``end_id`` alone. Rows
    with equal ids are packed as documents of their own. An empty table gives no rows.
    """
    limit_text_batches(docs.sparkSession)
    rest = cut_documents(docs, tokenizer, end_id, length, id_col, text_col)
    packed, round_no, last, before = [], 0, False, None
    while True:
        step = stored(
            rest.mapInArrow(_pack_batches(length, window_tokens, round_no, last), PIECES), "packed-pieces"
        )
        packed.append(step.where("sequence_id is not null"))
        rest = step.where("sequence_id is null")
        left = rest.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        if not left:
            break
        round_no += 1
        # A tenth more than would just do, as the tasks' shares differ a little.
        windows = 11 * left // (10 * window_tokens) + 1
        # The first round packs the input's own partitions, which can be much smaller than a window.
        last = windows == 1 or (before is not None and 2 * left > before)
        before = left
        rest = rest.repartition(windows)
    result = packed[0]
    for part in packed[1:]:
        result = result.union(part)
    return result


def packed_training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and describe each piece."""
    return describe_pieces(read_table(spark, source_dir, "documents"))


def describe_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of the packed documents, with a checksum in place of the ids."""
    packed = pack_sequences(docs, default_tokenizer(), end_id=1)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
