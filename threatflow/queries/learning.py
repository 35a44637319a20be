"""Queries that train and apply models using analyst labels or traffic history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatflow.config import DEFAULT_SETTINGS
from threatflow.models import calibration, seasonality
from threatflow.plans import learning as jobs
from threatflow.queries.common import RUN_TS, Dataset, week_start
from threatflow.session import new_scratch_path


def script_threat_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored and queued script with a classifier trained on analyst labels."""
    return _train_and_assess(Dataset(spark, folder), "script")


def image_url_threat_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored and queued image with a URL and domain model trained on analyst labels."""
    return _train_and_assess(Dataset(spark, folder), "image")


def _train_and_assess(data: Dataset, kind: str) -> DataFrame:
    model_dir = new_scratch_path(data.spark)
    scored = jobs.train_asset_model(
        kind, data.assets(), data.queue(), data.findings(), model_dir
    )
    is_suspicious = col("threat_score") >= DEFAULT_SETTINGS.suspicious_score
    return scored.select(
        "asset_id",
        "is_malicious",
        "held_out",
        "threat_score",
        is_suspicious.alias("is_suspicious"),
    )


def domain_name_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every viewed or listed domain solely by name similarity to suspicious domains."""
    data = Dataset(spark, folder)
    return jobs.train_domain_name_model(
        data.assets(), data.views(), new_scratch_path(spark)
    )


def severity_threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at each score threshold against analyst labels."""
    data = Dataset(spark, folder)
    return calibration.evaluate_thresholds(data.assets(), data.findings())


def threat_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each threat score to a probability of being malicious, using analyst labels."""
    data = Dataset(spark, folder)
    return calibration.calibrate_scores(data.assets(), data.findings())


def traffic_baseline_model(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return last week's actual and forecast hourly views for each high-traffic domain.

    The forecast is fitted on the preceding four weeks.
    """
    views = Dataset(spark, folder).views()
    start = week_start(run_ts)
    return seasonality.forecast_week(
        views, seasonality.fit_weekly_profile(views, start), start
    )
