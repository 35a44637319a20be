"""Streaming SMS jobs: make blocking decisions and alert on visits to suspect domains in messages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import (
    EPOCH,
    timestamp_lit,
    add_duration,
    get_time_bounds,
)
from threatflow.operators import sms as messages
from threatflow.operators.views import clean_views
from threatflow.session import materialize, run_concurrently
from threatflow.sources.inputs import InputError
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming.feeds import StreamSource
from threatflow.streaming.runtime import start_stream


def upsert_sms_decisions(
    sms: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    revisit: bool = False,
) -> None:
    """Evaluate each message against the latest signals snapshot and upsert its decision.

    Each decision stores its message's tokens, which are re-evaluated together with any later rows
    for that message. With ``revisit``, all messages in the snapshot's lookback window are
    re-evaluated as well.
    """
    signals_ts = warehouse.signals.latest()
    if signals_ts is None:
        raise InputError("no signals are stored yet")
    incoming_tokens = materialize(messages.extract_sms_domains(sms).drop("token_no"))
    ids_to_evaluate = incoming_tokens.select("sms_id")
    if revisit:
        is_recent = col("received_ts") >= timestamp_lit(
            signals_ts - settings.sms_lookback
        )
        ids_to_evaluate = ids_to_evaluate.union(
            warehouse.live_sms.keys_where(is_recent)
        )
    existing_decisions = warehouse.live_sms.read(ids_to_evaluate)
    existing_tokens = existing_decisions.withColumn("domain", explode("tokens")).select(
        *incoming_tokens.columns
    )
    decisions = messages.build_message_decisions(
        incoming_tokens.union(existing_tokens),
        warehouse.signals.snapshot(signals_ts),
        settings.severity,
        distinct_hits=True,
    )
    warehouse.live_sms.upsert(
        decisions.withColumn("signals_ts", timestamp_lit(signals_ts))
    )


def stream_sms_blocking(
    sms: StreamSource,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Evaluate messages as they arrive, and re-evaluate recent ones when the signals change.

    The log of completed signal runs is a second source, so new signals trigger a batch even when no
    messages arrive.
    """
    signal_runs_reader = warehouse.spark.readStream.schema("run_ts timestamp").options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if run_bounds := get_time_bounds(batch_df, "run_ts"):
            warehouse.signals.mark_finished(
                max(run_bounds[1], warehouse.signals.latest() or EPOCH)
            )
        upsert_sms_decisions(
            batch_df, warehouse, settings, revisit=run_bounds is not None
        )

    sources = [sms, signal_runs_reader.parquet(warehouse.signal_runs.location)]
    return start_stream("sms_blocking", sources, process_batch, warehouse, every)


def stream_lure_visits(
    sms: StreamSource,
    raw_views: StreamSource,
    current_suspects: Callable[[], DataFrame],
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write an alert when a user views a suspect domain within an hour of a message mentioning it.

    The query keeps no streaming state. Both sides of the join are written to hourly partitions and
    each batch reads only the relevant hours, so either side can arrive arbitrarily later than the
    other. A view counts if its domain is in ``current_suspects()`` when the view arrives, even if
    the domain was not yet suspect when the message arrived.
    """
    mentions_table = warehouse.live_mentions
    visits_table = warehouse.live_visits

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = messages.filter_suspect_visits(batch_df, current_suspects())
        mentions = batch_df.filter("received_ts IS NOT NULL").select(
            *mentions_table.columns
        )
        visits, mentions = materialize(visits.distinct()), materialize(
            mentions.distinct()
        )
        run_concurrently(
            warehouse.spark,
            lambda: visits_table.replace_delivery(visits, batch_id),
            lambda: mentions_table.replace_delivery(mentions, batch_id),
        )
        window = messages.LURE_WINDOW
        earlier_mentions = mentions_table.read_around(
            _explode_range_bounds(visits, "view_ts", -window, "received_ts")
        )
        later_visits = visits_table.read_around(
            _explode_range_bounds(mentions, "received_ts", window, "view_ts")
        )
        matches = messages.join_mentions_to_visits(earlier_mentions, visits)
        _upsert_alerts(
            matches.union(messages.join_mentions_to_visits(mentions, later_visits)),
            warehouse,
        )

    def select_on_time_views(df: DataFrame) -> DataFrame:
        on_time = df.filter(
            col("ingest_ts") <= add_duration("view_ts", settings.lateness)
        )
        return clean_views(on_time).select(*visits_table.columns)

    sources = [
        sms.transform(messages.addressed_mentions),
        raw_views.transform(select_on_time_views),
    ]
    return start_stream("lure_visits", sources, process_batch, warehouse, every)


def _explode_range_bounds(
    df: DataFrame, column: str, offset: timedelta, output_column: str
) -> DataFrame:
    return df.select(
        explode(array(column, add_duration(column, offset))).alias(output_column)
    )


def _upsert_alerts(matches: DataFrame, warehouse: Warehouse) -> None:
    alerts = warehouse.lure_visits
    earliest = materialize(
        matches.groupBy(*alerts.keys).agg(F.min("received_ts").alias("new_ts"))
    )
    existing = alerts.read(earliest.select(*alerts.keys))
    alerts.upsert(
        earliest.join(existing, alerts.keys, "left")
        .filter("received_ts IS NULL OR new_ts < received_ts")
        .withColumn("received_ts", col("new_ts"))
    )
