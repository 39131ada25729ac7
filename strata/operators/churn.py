"""Cancellation model for loyalty members.

Per-member features are built with one grouped aggregation over flight
activity (rows, active months, first and last active month, flights, distance
and points) joined to the member's history columns. A gradient-boosted tree
classifier from Spark ML learns the label "has a cancellation year" on the
members outside the hold-out set and scores every member. The hold-out set is
fixed by the last digit of the member number, so it is stable across runs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import parse_double, parse_int
from strata.session import stored

KEY = "Loyalty_Number"
HELD_OUT_DIGITS = ["7", "8", "9"]
CATEGORICAL = ["Loyalty_Card", "Education", "Gender", "Marital_Status", "Enrollment_Type"]
NUMERIC = [
    "activity_rows",
    "active_months",
    "first_period",
    "last_period",
    "flights",
    "distance",
    "points",
    "redeemed",
    "enroll_period",
    "clv",
    "salary",
]


MOST_VALUES = 30  # of a text column that stand for themselves; rarer ones count as "other"


@dataclass
class CancellationScores:
    scores: DataFrame  # (Loyalty_Number, cancel_probability)
    heldout_auc: float


def _calendar_year(c: str):
    """A year from 1 to 9999, else NULL."""
    return F.when(parse_int(c).between(1, 9999), parse_int(c))


def group_rare_values(df: DataFrame, columns: list[str], most: int = MOST_VALUES) -> DataFrame:
    """Keep the ``most`` frequent values of each text column and call all others "other"."""
    for c in columns:
        common = df.groupBy(c).count().orderBy(F.desc("count"), c).limit(most).collect()
        df = df.withColumn(c, F.when(F.col(c).isin([row[c] for row in common]), F.col(c)).otherwise("other"))
    return df


def member_features(history: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per distinct member: label, hold-out flag and features."""
    period = _calendar_year("Year") * 12 + parse_int("Month")
    act = activity.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.count_distinct(period).alias("active_months"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.sum(parse_double("Total_Flights")).alias("flights"),
        F.sum(parse_double("Distance")).alias("distance"),
        F.sum(parse_double("Points_Accumulated")).alias("points"),
        F.sum(parse_double("Points_Redeemed")).alias("redeemed"),
    )
    members = history.groupBy(KEY).agg(
        F.max(F.col("Cancellation_Year").isNotNull().cast("double")).alias("label"),
        *[F.max(c).alias(c) for c in CATEGORICAL],
        F.max(_calendar_year("Enrollment_Year") * 12 + parse_int("Enrollment_Month")).alias(
            "enroll_period"
        ),
        F.max(parse_double("CLV")).alias("clv"),
        F.max(parse_double("Salary")).alias("salary"),
    )
    last_char = F.substring(F.trim(F.col(KEY)), -1, 1)
    return (
        members.join(act, KEY, "left")
        .withColumn("held_out", last_char.isin(*HELD_OUT_DIGITS))
        .fillna(0.0, subset=[c for c in NUMERIC if c not in ("first_period", "last_period")])
        .fillna(-1.0, subset=["first_period", "last_period"])
        .fillna("unknown", subset=CATEGORICAL)
        .withColumns({c: F.col(c).cast("double") for c in NUMERIC})
    )


def fit_cancellation_model(history: DataFrame, activity: DataFrame, seed: int = 7) -> CancellationScores:
    """Train on members outside the hold-out set; score every member and log the held-out figure."""
    feats = stored(member_features(history, activity), "member-features")
    feats = group_rare_values(feats, CATEGORICAL)
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_idx" for c in CATEGORICAL], outputCol="features"
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    prob = vector_to_array("probability")[1]
    heldout = scored.where(F.col("held_out"))
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    ).evaluate(heldout)
    logging.getLogger(__name__).info("area under the ROC curve on held-out members: %.4f", auc)
    scores = scored.select(KEY, prob.alias("cancel_probability"))
    return CancellationScores(scores=scores, heldout_auc=float(auc))
