"""Customer models on Spark ML: behaviour segments and subscription propensity.

Both start from one feature row per customer, aggregated on the cluster from
the deduplicated purchases; training and scoring are distributed Spark ML
stages, never a collect of the customers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.operators.history import dedupe_purchases

SEGMENT_FEATURES = ["age", "total_spend", "n_purchases", "previous_purchases"]
PROPENSITY_FEATURES = ["age", "total_spend", "avg_spend", "n_purchases", "previous_purchases",
                       "fast_shipping_share", "discount_share"]
FAST_SHIPPING = ("快递", "两日达", "次日达")


def customer_features(purchases: DataFrame) -> DataFrame:
    """One row per customer: age, spend, purchase counts, shipping and discount habits.

    The rows are checkpointed, as every step of a model's training and scoring reads them again.
    """
    latest = F.struct("purchased_at", "purchase_id")
    return (dedupe_purchases(purchases).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max_by("age", latest).cast("double").alias("age"),
                 F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("double").alias("total_spend"),
                 F.avg("amount_usd").alias("avg_spend"),
                 F.count(F.lit(1)).cast("double").alias("n_purchases"),
                 F.max_by("previous_purchases", latest).cast("double").alias("previous_purchases"),
                 F.avg(F.col("shipping_type").isin(*FAST_SHIPPING).cast("double"))
                 .alias("fast_shipping_share"),
                 F.avg((F.col("discount_applied") == labels.YES).cast("double"))
                 .alias("discount_share"),
                 F.max_by("subscribed", latest).alias("subscribed"))
            .checkpoint())


def _assembled(features: list[str]) -> list:
    filled = [f"_{c}" for c in features]
    return [Imputer(inputCols=features, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)]


def customer_segments(purchases: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each customer to one of ``k`` behaviour segments (k-means on scaled features).

    Spend and counts enter on a log scale, so that a shared account with a
    tenth of all purchases does not take a segment of its own; missing features
    take the median of all customers. Returns the raw features, the segment and
    the squared distance to the segment centre in scaled space.
    """
    feats = customer_features(purchases)
    logged = [f"log_{c}" for c in SEGMENT_FEATURES]
    feats = feats.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0)))
                               for c in SEGMENT_FEATURES})
    model = Pipeline(stages=_assembled(logged) + [
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")]).fit(feats)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    spark = feats.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "segment int, _centre array<double>")
    scored = scored.join(F.broadcast(centre_df), "segment")
    dist = F.aggregate(F.zip_with(vector_to_array("features"), "_centre",
                                  lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return scored.select("customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES,
                         dist.alias("distance"))


def subscription_propensity(purchases: DataFrame, test_share: float = 0.2,
                            seed: int = 11) -> DataFrame:
    """Score every customer's probability of subscribing with a logistic regression.

    The label is the customer's latest subscription flag. Customers are split
    into train and test by a hash of their id, so the split is stable; the
    model is fitted on the training part and scores everyone. Customers without
    a flag are scored but not used for training.
    """
    feats = customer_features(purchases).withColumn(
        "label", F.when(F.col("subscribed").isNotNull(),
                        (F.col("subscribed") == labels.YES).cast("double")))
    bucket = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1000)) / 1000.0
    feats = feats.withColumn("split", F.when(bucket < test_share, "test").otherwise("train"))
    pipeline = Pipeline(stages=_assembled(PROPENSITY_FEATURES) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipeline.fit(feats.where((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = model.transform(feats)
    return scored.select("customer_id", "split", "label",
                         vector_to_array("probability")[1].alias("probability"),
                         *PROPENSITY_FEATURES)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the test customers."""
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(test)
