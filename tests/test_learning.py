"""Terms that the classifier may leave out; all terms are made up for the test."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from shelfline.plans.learning import MIN_SHARE, PENALTY


def test_terms_below_the_least_share_get_no_weight(spark):
    n = 20_002
    assert 1 / n < MIN_SHARE
    # "rare" tells the label of its only row, and "often" that of most rows.
    often, rare = F.when(F.col("id") % 2 == 1, "often").otherwise("other"), F.when(F.col("id") == 1, "rare").otherwise("all")
    rows = spark.range(n).select((F.col("id") % 2).cast("double").alias("label"), F.array(often, rare).alias("terms"))
    counted = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(rows)
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=10).fit(counted.transform(rows))
    weights = dict(zip(counted.vocabulary, model.coefficients))
    assert weights["rare"] == 0 and weights["often"] != 0
