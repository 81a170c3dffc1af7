"""Models learned from the catalog with Spark ML.

* The top-category classifier learns a product's top category from every word of
  its name, plain and with its position, and every word of its description. A
  logistic regression with an L1 penalty leaves weights only to words that tell
  categories apart, so words shared by all of them do no harm. It predicts for
  held-out products and for products listed without a category.
* The rating model learns a product's rating from the words of its reviews:
  each review row is one training example labelled with its product's rating,
  and a product's prediction is the mean over its reviews, so a product with
  millions of reviews is never gathered into one row.

Evaluation products are those whose id ends in a digit; their labels are never
used in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.shared_tables import stored
from shelfline.plans import core
from shelfline.plans.staging import staging_from_tables

TERM_PATTERN = r"[^\p{L}\p{Nd}]+"
HASH_FEATURES = 1 << 18
#: No number of terms is too many for the classifier.
MAX_TERMS = (1 << 31) - 1
#: Weight of the classifier's L1 penalty.
PENALTY = 0.01
#: The share of training products below which the penalty leaves a term no weight. A term that
#: a share p of them has changes the loss by at most sqrt(p / (1 - p)) per unit of its
#: standardized weight, and a weight stays 0 unless that exceeds the penalty.
MIN_SHARE = PENALTY**2 / (1 + PENALTY**2)


def is_evaluation_product(col: str = "product_id"):
    """Products whose labels are held back from training: ids that end in a digit."""
    return F.col(col).rlike("[0-9]$")


def _text_features(input_col: str) -> list:
    return [
        RegexTokenizer(inputCol=input_col, outputCol="_terms", pattern=TERM_PATTERN, toLowercase=True),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="features"),
    ]


def product_terms():
    """All words of a product's name, plain and with their position, and of its description."""
    def words(c: str):
        return F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), TERM_PATTERN), lambda w: w != "")

    name = words("product_name")
    return F.concat(
        F.transform(name, lambda w: F.concat(F.lit("name:"), w)),
        F.transform(name, lambda w, i: F.concat_ws(":", i, w)),
        words("about_product"),
    )


def build_top_category_classifier(dim_product: DataFrame, product_top_category: DataFrame) -> DataFrame:
    """(product_id, predicted_top_category, is_evaluation) for evaluation
    products and for products without a top category."""
    # Stored, as each step of the training reads them again.
    products = stored(dim_product.select("product_id", product_terms().alias("_terms")), "product-terms")
    product_top_category = stored(product_top_category.select("product_id", "top_category"), "top-categories")
    labelled = products.join(product_top_category, "product_id", "inner")
    train = labelled.where(~is_evaluation_product())
    indexer = StringIndexer(inputCol="top_category", outputCol="label", handleInvalid="skip")
    # The penalty leaves weights only to the words that tell categories apart.
    model = Pipeline(
        stages=[indexer,
                CountVectorizer(inputCol="_terms", outputCol="features", binary=True, vocabSize=MAX_TERMS, minDF=MIN_SHARE),
                LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60)]
    ).fit(train)
    labels = model.stages[0].labels
    evaluation = (
        products.join(product_top_category.select("product_id").distinct(), "product_id", "left_semi")
        .where(is_evaluation_product())
        .withColumn("is_evaluation", F.lit(True))
    )
    unlabelled = products.join(product_top_category, "product_id", "left_anti").withColumn(
        "is_evaluation", F.lit(False)
    )
    scored = model.transform(evaluation.unionByName(unlabelled).withColumn("top_category", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted_top_category", labels=labels)
    return named.transform(scored).select("product_id", "predicted_top_category", "is_evaluation")


def build_rating_model(dim_product: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Per reviewed product, rated or not: predicted rating from its review texts.

    Columns: product_id, rating, predicted_rating, reviews, is_evaluation.
    """
    text = F.concat_ws(" ", F.coalesce("review_title", F.lit("")), F.coalesce("review_content_item", F.lit("")))
    ratings = dim_product.select("product_id", "rating")
    reviews = review_rows.select("product_id", text.alias("text")).join(ratings, "product_id", "inner")
    train = reviews.where(~is_evaluation_product() & F.col("rating").isNotNull())
    model = Pipeline(
        stages=[*_text_features("text"),
                LinearRegression(labelCol="rating", maxIter=50, regParam=0.1, elasticNetParam=0.0)]
    ).fit(train)
    scored = model.transform(reviews)
    per_product = scored.groupBy("product_id", "rating").agg(
        F.avg(F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0))).alias("predicted_rating"),
        F.count(F.lit(1)).alias("reviews"),
    )
    return per_product.withColumn("is_evaluation", is_evaluation_product())


def rating_model_quality(predictions: DataFrame) -> DataFrame:
    """Held-out error of the rating model next to always predicting the training mean."""
    mean = predictions.where(~F.col("is_evaluation")).agg(F.avg("rating")).scalar()
    held = predictions.where("is_evaluation and rating is not null")
    return held.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col("rating"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("products"),
    )


# Queries over the landed tables ------------------------------------------------


def top_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    products = core.build_dim_product(st, ["product_id", "product_name", "about_product"])
    return build_top_category_classifier(products, core.build_product_top_category(st))


def rating_from_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_rating_model(core.build_dim_product(st), core.review_rows(st))
