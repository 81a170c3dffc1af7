"""How many tokens each text has, without keeping the tokens.

Texts go to Python as Arrow columns and only their lengths come back. They are encoded in
batches of about equal bytes, whatever the number of texts: short ones share a batch, and
a long one is cut into pieces where no token can reach across. The first white space after
a visible character is such a place, as tokenizers start a new token there.

A tokenizer that drops white space can be cut at all of it, so its pieces are words, and
each distinct word is encoded once in a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfline.llm.batches import in_equal_bytes, limit_text_batches
from shelfline.llm.tokens import default_tokenizer
from shelfline.sources.tables import read_table

#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 20
#: Words remembered in a task; all are forgotten together when there are more.
REMEMBERED_WORDS = 500_000
TOKEN_LIMIT = 2048

# Sentencepiece reads the mark U+2581 as a space.
_BOUNDARY = re.compile(r"(?<=[^\s\u2581]) (?=[^\s\u2581])")
_PROBES = ("It's A tEst, 12 of\n\tThe  END*** ", " x|", "Don'T!! 'll  7% \r\n me", "日本 é\n")


class TokenCounter:
    """Token counts as the tokenizer's own library gives them for whole texts.

    ``path`` names a ``.model`` file of sentencepiece or a ``.json`` file of tokenizers.
    Nothing is added to a text, cut off or padded.
    """

    def __init__(self, path: str):
        self.known: dict[bytes, int] = {}
        self.by_word = False
        # A sentencepiece model puts a space before each text, which stands for the one cut out.
        self.skip = int(path.endswith(".model"))
        if self.skip:
            model = SentencePieceProcessor(model_file=path)
            self.encode: Callable = lambda texts: model.encode(texts, num_threads=1)
            self.cuts = self.encode(["a b"]) == [[*self.encode(["a"])[0], *self.encode(["b"])[0]]]
            return
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.cuts = True
        self.by_word = all(
            self.encode([p])[0].ids == [i for w in self.encode(p.split()) for i in w.ids] for p in _PROBES
        )

    def _pieces(self, text: str) -> Iterator[str]:
        """The text, cut into pieces of about ``BATCH_BYTES`` if it is longer."""
        start = 0
        while self.cuts and (cut := _BOUNDARY.search(text, start + BATCH_BYTES)):
            yield text[start : cut.start()]
            start = cut.start() + self.skip
        yield text[start:]

    def _lengths(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(ids) for ids in self.encode(texts)]
        words = [t.encode().split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := list(set().union(*words) - self.known.keys()):
            self.known.update(zip(new, map(len, self.encode([w.decode() for w in new]))))
        return [sum(map(self.known.__getitem__, own)) for own in words]

    def count(self, texts: pa.Array) -> list[int]:
        """The number of tokens of each text; 0 for null."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        counts: list[int] = []
        for start, end in in_equal_bytes(sizes, BATCH_BYTES):
            own = [t or "" for t in texts.slice(start, end - start).to_pylist()]
            if len(own) == 1:
                counts.append(sum(self._lengths([piece])[0] for piece in self._pieces(own[0])))
            else:
                counts += self._lengths(own)
        return counts


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens of a text column, by the tokenizer file ``tokenizer``."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            yield pa.array(counter.count(texts), pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``over_limit`` tells texts of more than ``limit`` tokens. A null or empty text has no
    bytes and no tokens; repeated rows are counted each time; other columns are ignored.
    """
    limit_text_batches(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("txt"))
    counted = own.select(
        "doc_id", F.octet_length("txt").cast("long").alias("n_bytes"), token_count("txt", tokenizer).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents by the word tokenizer."""
    return count_tokens(read_table(spark, source_dir, "documents"), default_tokenizer())
