"""Queries that run each streaming job until it has processed all available input files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threatflow.functions.timegrid import start_of_day
from threatflow.operators.traffic import baseline_start, build_profile_for_runs
from threatflow.queries.common import (
    RUN_TS,
    Dataset,
    build_warehouse_with_signals,
    week_start,
)
from threatflow.sources import schemas
from threatflow.sources.inputs import SMS, VERDICTS, VIEWS
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming import assets, sms, traffic


def stream_views_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed views into five-minute buckets, allowing three hours of lateness."""
    warehouse = Warehouse.scratch(spark)
    traffic.stream_views_5min(
        Dataset(spark, folder).stream(VIEWS), warehouse
    ).awaitTermination()
    return warehouse.buckets.read()


def stream_traffic_anomaly(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Detect the past week's anomalies from a stream, using only the views ingested by each run."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    start_ts = week_start(run_ts)
    profile = build_profile_for_runs(data.views(), start_ts, run_ts)
    warehouse.profile.replace_window(
        profile, baseline_start(start_ts), start_of_day(run_ts)
    )
    traffic.stream_traffic_anomaly(
        data.stream(VIEWS), warehouse, start_ts, run_ts
    ).awaitTermination()
    traffic.close_slots(warehouse, start_ts, run_ts)
    return warehouse.anomalies.read()


def stream_new_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the queue of unassessed images and scripts from the page view stream."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    assets.stream_new_assets(
        data.stream(VIEWS), data.assets, warehouse
    ).awaitTermination()
    return warehouse.live_queue.read()


def stream_domain_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of suspicious domains from the verdict stream."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    assets.stream_domain_signals(
        data.stream(VERDICTS), data.assets, warehouse
    ).awaitTermination()
    return warehouse.live_domains.read()


def stream_sms_blocking(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return a blocking decision per message, made on arrival using the latest stored signals."""
    warehouse = build_warehouse_with_signals(spark, folder, run_ts)
    sms.stream_sms_blocking(
        Dataset(spark, folder).stream(SMS), warehouse
    ).awaitTermination()
    return warehouse.live_sms.read().select(*schemas.SMS_DECISIONS)


def stream_lure_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for users who visited a suspicious domain within an hour of an SMS with it."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    sms.stream_lure_visits(
        data.stream(SMS), data.stream(VIEWS), data.suspects, warehouse
    ).awaitTermination()
    return warehouse.lure_visits.read()
