"""Purchase propensity: the chance that a session ends in a transaction, from its first hits.

Features describe only the opening of a session (its first `early_hits` hits by hit number, and none from
the first purchase hit on) plus what is known when it starts (channel, device, visit number), so a score can
be given while the visit is under way.  Hits are sorted and sliced with array functions on the session row;
nothing is exploded.  The model is Spark ML's logistic regression, fitted by distributed gradient descent
over all sessions whose outcome is known.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.columns import element_count
from trellis.sources.sinks import publish, stage
from trellis.sources.tables import read_sessions

EARLY_HITS = 5
PURCHASE = "6"
EARLY_ACTIONS = ["0", "1", "2", "3", "4", "5"]
NUMERIC = ["is_mobile", "log_visit_number", "early_hits", "early_products", *[f"early_action_{a}" for a in EARLY_ACTIONS]]
FIELDS = [
    "full_visitor_id", "visit_id", "visit_start_time", "visit_number", "channel_grouping", "device.device_category", "device.is_mobile",
    "totals.transactions", "hits.hit_number", "hits.ecommerce_action.action_type", "hits.product.sku",
]


def known_outcome() -> Column:
    """Whether a session ended in a transaction; NULL where its purchase hit and its empty total disagree."""
    transactions = F.col("totals.transactions")
    purchase = F.coalesce(F.exists("hits", lambda h: h["ecommerce_action"]["action_type"] == PURCHASE), F.lit(False))
    return F.when(transactions.isNotNull(), transactions >= 1).when(~purchase, False)


def early_hits(most: int) -> Column:
    """The first `most` hits before the first purchase, by hit number; equal or missing numbers keep their order."""
    hits = F.transform("hits", lambda h, i: F.struct(
        h["hit_number"].isNotNull().alias("numbered"), h["hit_number"].alias("number"), i.alias("i"),
        h["ecommerce_action"]["action_type"].alias("action"), element_count(h["product"]).alias("products"),
    ))
    first = F.slice(F.array_sort(F.coalesce(hits, F.array())), 1, most)
    sale = F.array_position(F.transform(first, lambda h: F.coalesce(h["action"], F.lit(""))), PURCHASE)
    return F.slice(first, F.lit(1), F.when(sale > 0, sale - 1).otherwise(F.lit(most)).cast("int"))


def session_features(sessions: DataFrame, most: int = EARLY_HITS) -> DataFrame:
    """Features and known outcome of every session."""
    early = F.col("early")
    actions = [F.size(F.filter(early, lambda h: h["action"] == a)).cast("double").alias(f"early_action_{a}") for a in EARLY_ACTIONS]
    return sessions.withColumns({"early": early_hits(most), "bought": known_outcome()}).select(
        "full_visitor_id", "visit_id", "visit_start_time", "bought",
        F.coalesce("channel_grouping", F.lit("(none)")).alias("channel"),
        F.coalesce("device.device_category", F.lit("(none)")).alias("device_category"),
        F.coalesce(F.col("device.is_mobile").cast("double"), F.lit(0.0)).alias("is_mobile"),
        F.log1p(F.greatest(F.coalesce("visit_number", F.lit(1)), F.lit(0))).alias("log_visit_number"),
        F.size(early).cast("double").alias("early_hits"),
        F.aggregate(early, F.lit(0), lambda n, h: n + h["products"]).cast("double").alias("early_products"),
        *actions,
    )


def purchase_propensity(features: DataFrame, reg: float = 0.01, iterations: int = 25) -> DataFrame:
    """A score from 0 to 1 for every row of `session_features`, learned from all rows whose `bought` is known.

    Without any known outcome all scores are 0.  `features` is read several times, so it should be a stored table.
    """
    columns = ["full_visitor_id", "visit_id", "visit_start_time", "bought"]
    known = features.where("bought IS NOT NULL").withColumn("label", F.col("bought").cast("double"))
    if known.isEmpty():
        return features.select(*columns, F.lit(0.0).alias("score"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["channel", "device_category"], outputCols=["channel_ix", "device_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["channel_ix", "device_ix"], outputCols=["channel_vec", "device_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, "channel_vec", "device_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", family="binomial", regParam=reg, maxIter=iterations),
        ]
    )
    scored = pipeline.fit(known).transform(features)
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"))


def purchase_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    features = stage(spark, session_features(read_sessions(spark, root, FIELDS)), "session_features")
    return publish(spark, purchase_propensity(features), "purchase_propensity")
