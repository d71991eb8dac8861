"""Lead scoring models trained with Spark ML on the per-lead feature table.

* :func:`booking_propensity` learns which leads the bot books from chat
  behaviour alone and scores leads held out of training.
* :func:`lead_rejection_scores` learns from manual review verdicts which leads
  are probably not real buyers and flags unreviewed ones for a review queue.

Both are logistic regressions over log-scaled counts (L-BFGS, deterministic:
the same input and settings give the same scores). Training and scoring are
distributed Spark ML jobs over the lead table; nothing passes through the
driver but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..operators.bookings import booked_leads
from ..operators.lead_features import FEATURES, lead_features
from ..session import ensure_checkpoint_dir


def _design(features: DataFrame) -> DataFrame:
    """Add the ``features`` vector: log(1 + x) of every feature column."""
    logged = features.select("*", *[F.log1p(F.col(c)).alias(f"log_{c}") for c in FEATURES])
    return VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES],
                           outputCol="features").transform(logged)


def _saved(rows: DataFrame) -> DataFrame:
    """``rows`` checkpointed to the cluster's checkpoint folder.

    Training and scoring both read the lead table; saving it once keeps the
    mention search from running twice and cuts the lineage a lost executor
    would have to replay.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _fit_score(train: DataFrame, score: DataFrame, reg: float) -> DataFrame:
    """Fit on ``train`` (``label`` 0/1) and return ``score`` with a ``score`` column in [0, 1]."""
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                               regParam=reg, elasticNetParam=0.0, standardization=True,
                               tol=1e-9).fit(train)
    return model.transform(score).withColumn("score",
                                             vector_to_array("probability")[1])


def booking_propensity(messages: DataFrame, projects: DataFrame, prospects: DataFrame,
                       appointments: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                       reg: float = 0.01) -> DataFrame:
    """``(lead_id, score)`` for every message lead with odd ``lead_id``.

    Leads with even ``lead_id`` are the training set; the label is whether the
    bot booked the lead at any time. Appointments give only the label, never
    a feature.
    """
    booked = booked_leads(appointments, cfg).withColumn("_booked", F.lit(1.0))
    rows = (_design(lead_features(messages, projects, prospects, cfg))
            .join(booked, "lead_id", "left")
            .withColumn("label", F.coalesce(F.col("_booked"), F.lit(0.0))))
    rows = _saved(rows)
    even = F.col("lead_id") % 2 == 0
    scored = _fit_score(rows.filter(even), rows.filter(~even), reg)
    return scored.select("lead_id", F.col("score").cast("double"))


def review_labels(lead_reviews: DataFrame) -> DataFrame:
    """One verdict per reviewed lead: 1.0 when some review says it is not a real buyer.

    Reviews without a verdict are ignored, as the blacklist ignores them.
    """
    return (lead_reviews.filter(F.col("lead_id").isNotNull() & F.col("is_real_lead").isNotNull())
            .groupBy("lead_id")
            .agg(F.max(F.when(F.col("is_real_lead"), 0.0).otherwise(1.0)).alias("label")))


def lead_rejection_scores(messages: DataFrame, lead_reviews: DataFrame, prospects: DataFrame,
                          projects: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                          threshold: float = 0.5, reg: float = 0.1) -> DataFrame:
    """Per message lead: its verdict if reviewed, the rejection score and a queue flag.

    Columns: ``lead_id``, ``reviewed``, ``rejected`` (null when unreviewed),
    ``score`` (probability of not being a real buyer) and ``flagged`` (an
    unreviewed lead scoring at least ``threshold``). The stronger
    regularisation suits the few labels manual review produces. With only
    one kind of verdict there is nothing to learn, and every score is that
    verdict's share.
    """
    labels = review_labels(lead_reviews)
    rows = (_design(lead_features(messages, projects, prospects, cfg))
            .join(labels, "lead_id", "left"))
    rows = _saved(rows)
    scored = _fit_score(rows.filter(F.col("label").isNotNull()), rows, reg)
    reviewed = F.col("label").isNotNull()
    return scored.select(
        "lead_id", reviewed.alias("reviewed"),
        F.when(reviewed, F.col("label") == 1.0).alias("rejected"),
        F.col("score").cast("double").alias("score"),
        (~reviewed & (F.col("score") >= F.lit(threshold))).alias("flagged"))
