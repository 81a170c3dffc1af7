"""Review texts as people wrote them, and what buyers complain about.

Review lists are packed with commas, and prose has commas too. The review fact splits on
every comma, so its titles and texts can be shifted or cut. Here a comma separates only where
prose would hardly have one, and a list counts only if it then has an item for each review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.shared_tables import stored
from shelfline.plans import core
from shelfline.plans.jobs import warehouse_for
from shelfline.plans.published import publish_checked
from shelfline.plans.staging import stage_listing_lines, staging_from_tables
from shelfline.sources import tables

CORPUS = "review_corpus"

# In prose, white space follows a comma; in careless prose also another comma or nothing.
_SEPARATOR = f",(?![{tx.WS_CLASS}])"
_STRICT_SEPARATOR = f",(?![{tx.WS_CLASS},]|\\z)"

# Stands for whatever keeps two words from forming a phrase.
_BREAK = "|"
# Ratings count with up to ten decimal places, and their sums are exact.
_RATING, _COUNT = "decimal(12,10)", "decimal(14,0)"


def _items(packed: str, count: Column) -> Column:
    """The items of a packed list of prose if it has ``count`` of them, else none."""
    plain, strict = (F.split(packed, separator, -1) for separator in (_SEPARATOR, _STRICT_SEPARATOR))
    found = F.when(F.size(plain) == count, plain).when(F.size(strict) == count, strict)
    return F.coalesce(found, F.array().cast("array<string>"))


def build_review_corpus(staging: DataFrame) -> DataFrame:
    """(review_id, user_id, title, text) for each distinct review id.

    Title and text are the first that any line has for the review, in feed order, and null
    if no line has one. A line with a single review gives it all of its text.
    """
    trimmed = {c: F.transform(tx.split_items(c, core.LIST_SEP), lambda x: F.nullif(F.trim(x), F.lit(""))) for c in ("review_id", "user_id")}
    lines = core.with_product(staging).where(~tx.is_null_or_empty("review_id"))
    lines = lines.select(
        "source_row_id", "review_title", "review_content", trimmed["review_id"].alias("ids"), trimmed["user_id"].alias("users")
    )
    count = F.size("ids")
    texts = F.when(count == 1, F.array("review_content")).otherwise(_items("review_content", count))
    lines = lines.select("source_row_id", "ids", "users", _items("review_title", count).alias("titles"), texts.alias("texts"))
    each = lines.select("source_row_id", F.posexplode(F.arrays_zip("ids", "users", "titles", "texts")).alias("at", "review"))
    each = each.where("review.ids IS NOT NULL").select(
        F.col("review.ids").alias("review_id"),
        F.col("review.users").alias("user_id"),
        *(F.nullif(tx.strip_ws(f"review.{many}"), F.lit("")).alias(one) for many, one in (("titles", "title"), ("texts", "text"))),
        F.struct("source_row_id", "at").alias("place"),
    )
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(c) for c in ("title", "text")]
    return each.groupBy("review_id").agg(F.min_by("user_id", "place").alias("user_id"), *first)


def phrases(texts: DataFrame) -> DataFrame:
    """(review_id, phrase) for each two words of ``text`` with only white space between them."""
    marked = F.regexp_replace("text", f"[^\\p{{L}}\\p{{Nd}}{tx.WS_CLASS}]+", f" {_BREAK} ")
    words = texts.select("review_id", F.split(tx.strip_ws(marked), f"[{tx.WS_CLASS}]+").alias("word"))
    following = F.slice("word", F.lit(2), F.size("word")).alias("next")
    pairs = words.select("review_id", "word", following).select("review_id", F.explode(F.arrays_zip("word", "next")).alias("pair"))
    pairs = pairs.where((F.col("pair.word") != _BREAK) & (F.col("pair.next") != _BREAK))
    return pairs.select("review_id", F.lower(F.concat_ws(" ", "pair.word", "pair.next")).alias("phrase")).distinct()


def build_complaint_phrases(
    dim_product: DataFrame, reviewed: DataFrame, product_top_category: DataFrame, corpus: DataFrame, top: int = 20
) -> DataFrame:
    """The phrases of each top category whose products fall short of its mean rating the most.

    ``reviewed`` has a row (product_id, review_id) for each review of a product. A product
    counts once for a phrase, however often its reviews repeat it, so shortfalls are sums
    over products. Products without a text or a rating from 0 to 5 are left out.
    """
    texts = corpus.where("text IS NOT NULL").select("review_id", "text")
    rated = dim_product.where(F.col("rating").between(0, 5)).select("product_id", F.col("rating").cast(_RATING).alias("rating"))
    links = reviewed.select("product_id", "review_id").distinct().join(rated.select("product_id"), "product_id", "left_semi")
    links = stored(links.join(texts.select("review_id"), "review_id", "left_semi"), "reviews-with-text")
    counted = rated.join(links.select("product_id"), "product_id", "left_semi").join(product_top_category, "product_id")
    counted = stored(counted.select("top_category", "product_id", "rating"), "rated-products")

    everyone = counted.groupBy("top_category").agg(F.count(F.lit(1)).alias("all"), F.sum("rating").alias("all_ratings"))
    said = links.join(phrases(texts), "review_id").select("product_id", "phrase").distinct()
    per_phrase = said.join(counted, "product_id").groupBy("top_category", "phrase").agg(
        F.count(F.lit(1)).alias("products"), F.sum("rating").alias("ratings")
    )
    # The shortfall times the number of all products, which needs no division and so is exact.
    exact = F.col("products").cast(_COUNT) * F.col("all_ratings") - F.col("all").cast(_COUNT) * F.col("ratings")
    short = per_phrase.join(everyone, "top_category").withColumn("exact", exact).where("exact > 0")
    order = Window.partitionBy("top_category").orderBy(F.desc("exact"), "phrase")
    ranked = short.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    shortfall = F.col("exact").cast("double") / F.col("all")
    return ranked.select("top_category", "rank", "phrase", "products", shortfall.alias("shortfall"))


# Queries over the landed tables ------------------------------------------------


def review_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review's own title and text, stored as a table for text analysis."""
    built = {CORPUS: build_review_corpus(staging_from_tables(spark, source_dir))}
    return publish_checked(warehouse_for(spark, source_dir), built)[CORPUS]


def complaint_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """What buyers of the second shop complain about, whose ratings follow its reviews."""
    staging = stage_listing_lines(tables.partner_feed(spark, source_dir))
    return build_complaint_phrases(
        core.build_dim_product(staging),
        core.review_rows(staging),
        core.build_product_top_category(staging),
        stored(build_review_corpus(staging), "review-texts"),
    )
