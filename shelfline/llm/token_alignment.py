"""Which tokens of one tokenizer correspond to which tokens of another.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, the two
are linked, and these places cut a text into groups. Over a corpus, the counts of linked id
pairs tell how to carry token statistics from one vocabulary to the other.

Most groups hold one token of each tokenizer with the same bytes. Which id of B that is
follows from the id of A alone, so such links are counted in one vector as long as A's
vocabulary. Only the pairs of the other groups are shuffled.

A table of pair counts stays small whatever the corpus: of two tokens that end together,
one ends with the bytes of the other, so a token of n bytes has at most n shorter partners
(two for a single byte, which may also be written as a fallback piece).

A first pass tokenizes each text and stores its links as packed numbers; counting and
scoring read these. No token of either tokenizer spans the start of white space after a
visible character, so texts are cut there and each distinct word is aligned once in a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfline.llm.batches import in_equal_bytes, limit_text_batches
from shelfline.llm.tokens import _byte_letters
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

BATCH_BYTES = 1 << 21
#: Words remembered in a task; all are forgotten together when there are more.
REMEMBERED_WORDS = 300_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, other binary"
)
_WORD_STARTS = re.compile(r"(?<=\S)(?= +[^ ])")


class TokenizerPair:
    """Tokenizer A, a byte-level ``.json`` file, and B, a sentencepiece ``.model`` file.

    Links are packed as numbers: a pair of equal bytes as its id of A, any other pair as
    ``a * size_b + b``.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=path_b)
        byte_of = {letter: bytes([b]) for b, letter in _byte_letters().items()}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = b"".join(byte_of.get(c, c.encode()) for c in token)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.size_a, self.size_b = len(self.bytes_a), len(self.bytes_b)
        self.same_type = np.min_scalar_type(self.size_a)
        self.other_type = np.min_scalar_type(self.size_a * self.size_b)

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1."""
        # Fallback pieces come first, so a plain piece of the same byte takes their place.
        order = sorted(range(self.size_b), key=lambda i: not self.b.is_byte(i))
        by_bytes = {self.bytes_b[i]: i for i in order}
        return np.array([by_bytes.get(raw, -1) for raw in self.bytes_a], np.int64)


class Aligner:
    """Aligns texts; remembers the words it has seen."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.size = [np.array([len(raw) for raw in own], np.int64) for own in (pair.bytes_a, pair.bytes_b)]
        digits = [str(i).encode() for i in range(max(pair.size_a, pair.size_b))]
        self.digits = np.array(digits).view(np.uint8).reshape(len(digits), -1)
        #: (tokens of A, tokens of B, groups as text, links of equal bytes, other links)
        self.known: dict[str, tuple[int, int, bytes, bytes, bytes] | None] = {}

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        spaced = self.pair.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        return [e.ids for e in spaced], self.pair.b.encode(words, num_threads=1)

    def _learn(self, words: list[str]) -> None:
        """Align words, each with a space before it; those whose bytes a tokenizer changes become null."""
        pair = self.pair
        whole = []
        for word, a, b in zip(words, *self._encode(words)):
            raw = b" " + word.encode()
            if b"".join([pair.bytes_a[i] for i in a]) == raw == b"".join([pair.bytes_b[i] for i in b]):
                whole.append((word, a, b))
            else:
                self.known[word] = None
        if not whole:
            return
        names, own_a, own_b = zip(*whole)
        last_a, last_b = np.cumsum([*map(len, own_a)]), np.cumsum([*map(len, own_b)])
        a = np.fromiter(chain.from_iterable(own_a), np.int64, last_a[-1])
        b = np.fromiter(chain.from_iterable(own_b), np.int64, last_b[-1])
        # All words are laid end to end; their ends are ends of tokens in both.
        ends_a, ends_b = np.cumsum(self.size[0][a]), np.cumsum(self.size[1][b])
        at_b = np.searchsorted(ends_b, ends_a)
        closes_a = ends_b[at_b] == ends_a
        group_a, group_b = np.flatnonzero(closes_a), at_b[closes_a]
        closes_b = np.zeros(len(b), bool)
        closes_b[group_b] = True

        text, text_ends = self._describe(a, b, group_a, group_b, closes_a, closes_b, last_a, last_b)
        link_a, link_b = a[group_a], b[group_b]
        is_same = pair.same[link_a] == link_b
        same = link_a[is_same].astype(pair.same_type)
        other = (link_a * pair.size_b + link_b)[~is_same].astype(pair.other_type)
        links = np.searchsorted(group_a, last_a)  # links up to the end of each word
        same_ends = np.append(0, np.cumsum(is_same))[links]
        rows = zip(
            names, map(len, own_a), map(len, own_b), _pieces(text, text_ends),
            _pieces(same.tobytes(), same_ends * same.itemsize),
            _pieces(other.tobytes(), (links - same_ends) * other.itemsize),
        )
        self.known.update((name, entry) for name, *entry in rows)

    def _describe(self, a, b, group_a, group_b, closes_a, closes_b, last_a, last_b) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each word's groups end in it."""
        # Within a group the tokens of A come first: each token moves behind those of the
        # other side that belong before it.
        before_a = np.append(0, group_b + 1)[np.cumsum(closes_a) - closes_a]
        before_b = (group_a + 1)[np.cumsum(closes_b) - closes_b]
        chars = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        for ids, before, closes, mark in ((a, before_a, closes_a, b"|"), (b, before_b, closes_b, b";")):
            at = np.arange(len(ids)) + before
            chars[at, :-1] = self.digits[ids]
            chars[at, -1] = np.where(closes, mark[0], ord(","))
        used = chars != 0
        return chars[used].tobytes(), np.cumsum(used.sum(axis=1))[last_a + last_b - 1]

    def align(self, text: str) -> tuple[int, int, int, str, bytes, bytes]:
        """Token counts, groups, their hash and the packed links of a text that was looked at."""
        entries = [self.known[w] for w in _words(text)] if text else []
        if not entries or None in entries:
            return 0, 0, 0, "", b"", b""
        n_a, n_b, groups, same, other = zip(*entries)
        same, other = b"".join(same), b"".join(other)
        links = len(same) // self.pair.same_type.itemsize + len(other) // self.pair.other_type.itemsize
        digest = hashlib.sha256(b"".join(groups)[:-1]).hexdigest()
        return sum(n_a), sum(n_b), links, digest, same, other

    def look_at(self, texts: list[str]) -> None:
        """Align all words of the texts that are not known yet, in one go."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = set(chain.from_iterable(_words(t) for t in texts if t))
        if new := list(words - self.known.keys()):
            self._learn(new)


def _words(text: str) -> list[str]:
    """The text cut before spaces, without the space that starts each word."""
    words = text.split(" ")
    if "" in words:  # spaces in a row, at the start or at the end
        return [w[1:] for w in _WORD_STARTS.split(" " + text)]
    return words


def _pieces(raw: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return [raw[i:j] for i, j in zip([0, *ends], ends)]


def align_documents(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its token counts, groups and packed links.

    A null or empty text has no tokens, and neither has one whose bytes a tokenizer
    changes, as its places could not be compared. Repeated rows are aligned each time;
    other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(TokenizerPair(path_a, path_b))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for start, end in in_equal_bytes(sizes, BATCH_BYTES):
                ids, texts = batch.slice(start, end - start).columns
                texts = texts.to_pylist()
                aligner.look_at(texts)
                columns = zip(*map(aligner.align, texts))
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "other"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    limit_text_batches(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("txt"))
    return own.mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(a_id, b_id, links) for every pair of ids that :func:`align_documents` linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(path_a, path_b)
        same = np.zeros(pair.size_a, np.int64)

        def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, n)], names=["a_id", "b_id", "n"])

        for batch in batches:
            same += np.bincount(_numbers(batch.column(0), pair.same_type)[0], minlength=pair.size_a)
            codes, n = np.unique(_numbers(batch.column(1), pair.other_type)[0], return_counts=True)
            yield rows(codes // pair.size_b, codes % pair.size_b, n)
        seen = np.flatnonzero(same)
        yield rows(seen, pair.same[seen], same[seen])

    counted = aligned.select("same", "other").mapInArrow(count, "a_id long, b_id long, n long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("n").alias("links"))


def score_documents(aligned: DataFrame, links: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Add to each aligned document how usual its links are in ``links``.

    ``n_links`` counts its links, ``n_best`` those whose pair is the most frequent one of
    its id of B (ties included), and ``count_sum`` adds up the counts of their pairs.
    """
    # At most a few partners per token, whatever the corpus; see the head of this module.
    table = links.toArrow()
    a, b, n = (table.column(c).to_numpy() for c in ("a_id", "b_id", "links"))
    best = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, b, n)
    counts = aligned.sparkSession.sparkContext.broadcast((a, b, n, n == best[b]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(path_a, path_b)
        a, b, n, is_best = counts.value
        same = pair.same[a] == b
        by_a = np.zeros((2, pair.size_a), np.int64)
        by_a[:, a[same]] = n[same], is_best[same]
        codes = (a * pair.size_b + b)[~same]
        order = np.argsort(codes)
        codes, by_pair = codes[order].astype(pair.other_type), np.stack([n, is_best])[:, ~same][:, order]
        for batch in batches:
            ids, same_ends = _numbers(batch.column("same"), pair.same_type)
            others, other_ends = _numbers(batch.column("other"), pair.other_type)
            found = np.searchsorted(codes, others)
            sums = [
                _sums(of_a[ids], same_ends) + _sums(of_pair[found], other_ends)
                for of_a, of_pair in zip(by_a, by_pair)
            ]
            kept = batch.columns[:5]
            yield pa.RecordBatch.from_arrays(
                [*kept[:4], kept[3], pa.array(sums[1]), pa.array(sums[0]), kept[4]], names=names
            )

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.mapInArrow(score, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in names))


def _numbers(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a binary column, and where those of each row end."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // dtype.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), ends.astype(np.int64)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values`` that ends at ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align two public tokenizers on all documents and score each document's links."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = stored(align_documents(read_table(spark, source_dir, "documents"), *paths), "aligned-tokens")
    return score_documents(aligned, count_links(aligned, *paths), *paths)
