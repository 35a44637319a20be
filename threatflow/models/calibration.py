"""Evaluation and calibration of threat scores against analyst findings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, element_at, explode, expr, lit

from threatflow.functions.arrays import rows_of
from threatflow.operators.dimensions import ASSET_KEY, KINDS
from threatflow.session import materialize, run_concurrently


def _count_findings_per_score(assets: DataFrame, findings: DataFrame) -> DataFrame:
    return (
        assets.filter("threat_score IS NOT NULL")
        .join(findings, ASSET_KEY, "left")
        .groupBy("kind", "threat_score")
        .agg(
            count("*").alias("assets"),
            count("is_malicious").alias("labelled"),
            count_if("is_malicious").alias("malicious"),
        )
    )


def evaluate_thresholds(
    assets: DataFrame,
    findings: DataFrame,
    threshold_pcts: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Compute precision and recall per kind, predicting malicious at or above each threshold."""
    default_counts = assets.sparkSession.range(1, numPartitions=1).select(
        rows_of({"kind": kind, "labelled": 0, "malicious": 0} for kind in KINDS)
    )
    return (
        _count_findings_per_score(assets, findings)
        .unionByName(default_counts, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn("is_predicted", expr("threat_score >= threshold_pct / 100"))
        .groupBy("kind", "threshold_pct")
        .agg(
            expr("sum(if(is_predicted, malicious, 0)) AS true_positives"),
            expr("sum(if(is_predicted, labelled - malicious, 0)) AS false_positives"),
            expr("sum(if(is_predicted, 0, malicious)) AS false_negatives"),
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_share",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_share",
        )
    )


def calibrate_scores(assets: DataFrame, findings: DataFrame) -> DataFrame:
    """Estimate the probability of being malicious per kind and score, using isotonic regression.

    Assets are first aggregated to one weighted point per distinct score. An unlabelled score takes
    the probability of the nearest lower labelled score, falling back to the lowest labelled score.
    """
    scores = materialize(_count_findings_per_score(assets, findings))
    fit_tasks = (
        partial(_calibrate, scores.filter(col("kind") == kind)) for kind in KINDS
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(assets.sparkSession, *fit_tasks)
    )


def _calibrate(scores: DataFrame) -> DataFrame:
    training_df = scores.filter("labelled > 0").withColumn(
        "share", expr("malicious / labelled")
    )
    if training_df.isEmpty():
        return scores.withColumn("probability", lit(None).cast("double"))
    model = IsotonicRegression(
        featuresCol="threat_score", labelCol="share", weightCol="labelled"
    ).fit(training_df)
    # Bucketize because model.transform would interpolate between boundaries. Bucketizer needs at
    # least two buckets, so scores below the first boundary get their own.
    bucketizer = Bucketizer(
        splits=[-math.inf, *model.boundaries.toArray().tolist(), math.inf],
        inputCol="threat_score",
        outputCol="step",
    )
    probability = element_at(
        lit(model.predictions.toArray()), expr("greatest(int(step), 1)")
    )
    return (
        bucketizer.transform(scores).withColumn("probability", probability).drop("step")
    )
