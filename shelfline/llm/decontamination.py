"""Test items inside training texts, found by spaced seeds.

A seed is a fixed mask over ten words: positions marked 1 are hashed, the others may
hold any word. Windows of training and test texts with equal hashes of a seed are hits,
also where single words were replaced; two of the masks skip words four and five apart.
Around a hit the two texts are compared word by word on the same alignment; the best
stretch, at one point for an equal word and one point less for a different one, tells
whether the text holds the item. Short items need fewer points than long ones, and items
shorter than a mask are found by their whole word sequence. Where a text holds an item, the
best hit's alignment is then followed over the whole item to tell how much of it is there.

The test windows are sent to every task in blocks of a fixed size, and each block meets
all training texts, so the training side is read but never shuffled. Texts are searched in
pieces of a fixed length, so that a task's memory does not depend on how long they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

SEEDS = ("1101101101", "1110010111", "1110111011", "1111011110")
SPAN = 10
#: Words compared on either side of a hit to decide whether it counts.
AROUND = 30
#: Points from which a text counts as holding a test item, or this share of the item's words if that is less.
MIN_OVERLAP = 12
MIN_SHARE = 0.45
#: Test windows sent to every task at once; each takes about 600 bytes.
BLOCK_WINDOWS = 100_000
#: Words of a text that are searched at a time.
PIECE_WORDS = 100


def word_hashes(text: str) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _seeded(words: str, at: str) -> Column:
    """For each seed, its number and the hash of the words it marks from position ``at`` on."""
    return F.array(*(
        F.xxhash64(F.lit(n), *(F.expr(f"get({words}, {at} + {k})") for k, mark in enumerate(seed) if mark == "1"))
        for n, seed in enumerate(SEEDS)
    ))


def _places(length: int) -> Column:
    """Places of the array ``words``, from ``first`` to ``last``, where ``length`` words follow."""
    end = f"least(last, size(words) - {length})"
    return F.expr(f"if({end} >= first, sequence(first, {end}), array())")


def _windows(table: DataFrame, *keep: str) -> DataFrame:
    """A row for each seed and place of the array ``words``."""
    placed = table.select(*keep, "words", F.explode(_places(SPAN)).alias("at"))
    return placed.select(*keep, "words", "at", F.explode(_seeded("words", "at")).alias("hash"))


def _sequences(table: DataFrame, length: int, *keep: str) -> DataFrame:
    """A row for each place of the array ``words`` where ``length`` words follow."""
    placed = table.select(*keep, "words", F.explode(_places(length)).alias("at"))
    each = (F.expr(f"get(words, at + {k})") for k in range(length))
    return placed.select(*keep, "words", "at", F.xxhash64(F.lit(-length), *each).alias("hash"))


def _pieces(texts: DataFrame) -> DataFrame:
    """(doc, before, words, first, last): the array ``words`` of each text in pieces.

    A piece has its own words from ``first`` to ``last``, and around them those that a hit there
    is compared with. ``before`` words of the text come before the piece.
    """
    piece = F.expr(f"""transform(
        sequence(0, size(words) - 1, {PIECE_WORDS}),
        own -> struct(
            greatest(own - {AROUND}, 0) as before,
            slice(words, greatest(own - {AROUND}, 0) + 1, least(own, {AROUND}) + {PIECE_WORDS + SPAN + AROUND}) as words,
            least(own, {AROUND}) as first))""")
    cut = texts.where(F.size("words") > 0).select("doc", F.explode(piece).alias("piece")).select("doc", "piece.*")
    return cut.withColumn("last", F.col("first") + (PIECE_WORDS - 1))


def item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, words) of each item that has words."""
    trimmed = F.regexp_replace(text_col, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    texts = items.select(F.col(id_col).alias("item"), trimmed.alias("txt")).where("txt != ''")
    return texts.select("item", word_hashes("txt").alias("words"))


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(hash, item, at, back, near, needed): hashed windows with the item's words around them.

    The window starts at word ``at`` of the item, and ``near`` ``back`` words before it. An item shorter than the masks is
    one window, all of which is ``needed``.
    """
    words = item_words(items, id_col, text_col).withColumn("n", F.size("words"))
    words = words.withColumns({"first": F.lit(0), "last": F.col("n")})
    needed = F.least(F.lit(MIN_OVERLAP), F.ceil(F.col("n") * MIN_SHARE).cast("int"))
    back = F.least("at", F.lit(AROUND))
    near = F.slice("words", F.col("at") - back + 1, back + SPAN + AROUND)
    found = _windows(words, "item", "n").select(
        "hash", "item", "at", back.alias("back"), near.alias("near"), needed.alias("needed")
    )
    for length in range(1, SPAN):
        short = _sequences(words.where(F.col("n") == length), length, "item", "n")
        found = found.union(short.select("hash", "item", "at", "at", "words", "n"))
    return found.distinct()


def _overlap(item: str, start: str) -> Column:
    """Points of the best stretch of the array ``item`` when laid over ``words`` from ``start`` on."""
    run = f"greatest(0, acc.run + if(get(words, {start} + k) <=> {item}[k], 1, -1))"
    return F.expr(f"""aggregate(
        sequence(0, size({item}) - 1),
        struct(0 as run, 0 as best),
        (acc, k) -> struct({run} as run, greatest(acc.best, {run}) as best),
        acc -> acc.best)""")


def _hits(docs: DataFrame, items: DataFrame, doc_id: str, doc_text: str, item_id: str, item_text: str, block_windows: int) -> DataFrame:
    """(doc, item, start) for each item that a text holds; word 0 of the item lies at word ``start``."""
    windows = stored(item_windows(items, item_id, item_text), "test-windows")
    blocks = -(-windows.count() // block_windows) or 1
    texts = docs.select(F.col(doc_id).alias("doc"), word_hashes(doc_text).alias("words"))
    pieces = _pieces(texts)
    hashed = _windows(pieces, "doc", "before")
    short = windows.where(F.size("near") < SPAN).select(F.size("near").alias("n")).distinct()
    for r in short.collect():  # each length under SPAN at most once
        hashed = hashed.union(_sequences(pieces, r.n, "doc", "before"))
    hashed = hashed.withColumnRenamed("at", "place")

    # Points and place in one number: its maximum is the best hit, and takes no sorting.
    start = F.col("before") + F.col("place") - F.col("at") + F.lit(2**31)
    scored = F.shiftleft(_overlap("near", "place - back").cast("long"), 32) + start

    def meet(block: int) -> DataFrame:
        part = windows.where(F.pmod("hash", F.lit(blocks)) == block) if blocks > 1 else windows
        hits = hashed.join(F.broadcast(part), "hash")  # a block has a fixed size
        return hits.select("doc", "item", "needed", scored.alias("scored"))

    found = reduce(DataFrame.union, map(meet, range(blocks)))
    best = found.groupBy("doc", "item").agg(F.max("scored").alias("scored"), F.first("needed").alias("needed"))
    # Only here: as a condition of the join, the comparison would keep it from being compiled.
    held = best.where(F.shiftright("scored", 32) >= F.col("needed"))
    return held.select("doc", "item", (F.col("scored") % 2**32 - 2**31).alias("start"))


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """(doc_id, item_id, overlap) for each test item that a training text holds.

    ``overlap`` is the number of the item's words in the text, less those replaced in between.
    Null and empty texts match nothing. An item of few words is held by every text that
    has these words in a row. Repeated rows give one result.
    """
    hits = stored(_hits(docs, items, doc_id, doc_text, item_id, item_text, block_windows), "test-hits")
    whole = stored(item_words(items, item_id, item_text).withColumnsRenamed({"item": "item_id", "words": "item_words"}), "item-words")
    lengths = whole.groupBy("item_id").agg(F.max(F.size("item_words")).alias("n"))
    # Only places go to the texts: so few bytes for each hit that the texts themselves need no shuffle to meet them.
    wanted = hits.join(lengths, F.col("item").eqNullSafe(F.col("item_id"))).select(
        "doc", "item_id", F.col("start").cast("int").alias("start"), "n"
    ).groupBy("doc").agg(F.collect_list(F.struct("item_id", "start", "n")).alias("held"))
    wanted = stored(wanted, "held-items")  # read back, its size is known
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("doc_text"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("doc"))).select("doc_id", "held", word_hashes("doc_text").alias("words"))
    # Each item gets only the words it lies on, not the whole text.
    below = F.expr("""transform(held, h -> struct(
        h.item_id as held_id, least(h.start, 0) as start, slice(words, greatest(h.start, 0) + 1, h.n) as words))""")
    placed = texts.select("doc_id", F.explode(below).alias("pair")).select("doc_id", "pair.*")
    compared = placed.join(whole, F.col("held_id").eqNullSafe(F.col("item_id")))
    points = compared.select("doc_id", "item_id", _overlap("item_words", "start").alias("overlap"))
    return points.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how many words of it."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their own columns."""
    hits = _hits(docs, items, "doc_id", "text", "item_id", "text", BLOCK_WINDOWS)
    held = hits.select(F.col("doc").alias("_held")).distinct()
    return docs.join(held, F.col("doc_id") == F.col("_held"), "left_anti")
