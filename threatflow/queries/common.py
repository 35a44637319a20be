"""Shared query helpers: the default run timestamp, stub scorers and common derived inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threatflow.config import Settings
from threatflow.functions.timegrid import DAY, every, start_of_day
from threatflow.operators import (
    content,
    dimensions,
    extraction,
    replay,
    scoring,
    signals,
    traffic,
)
from threatflow.operators.skew import filter_by_keys
from threatflow.operators.views import clean_views
from threatflow.plans.assets import read_input_assets
from threatflow.plans.blocking import run_domain_signals
from threatflow.plans.traffic import store_runs
from threatflow.sources.inputs import FETCHES, LABELS, VERDICTS, VIEWS, Inputs
from threatflow.sources.warehouse import Warehouse

RUN_TS = datetime(2024, 1, 30, 12, 10, tzinfo=UTC)
# Queries treat the input dimensions as a snapshot taken at the midnight before RUN_TS.
DATED_DIMENSION_SETTINGS = Settings(dimensions_as_of=start_of_day(RUN_TS))

# Stub threat model: fixed scores for two keywords and a default score for everything else.
_KEYWORD_SCORES = {"grabFields": 0.9375, "verify": 0.75}
_DEFAULT_SCORE = 0.125
KEYWORD_SCORER = dimensions.keyword_scorer(_KEYWORD_SCORES, _DEFAULT_SCORE)
_KEYWORD_MODEL = scoring.keyword_content_model(_KEYWORD_SCORES, _DEFAULT_SCORE)
PAYLOAD_SCORER = scoring.content_scorer(lambda: _KEYWORD_MODEL)


def make_failing_scorer(*failing_prefixes: str) -> dimensions.Scorer:
    """Build a scorer whose Python keyword model raises for asset ids with any given prefix."""

    def model(assets: Sequence[Any]) -> list[float]:
        if any(asset.asset_id.startswith(failing_prefixes) for asset in assets):
            raise RuntimeError("the model gave no answer")
        return [_KEYWORD_MODEL([asset.asset_ref.encode()]) for asset in assets]

    return scoring.model_scorer(lambda: model, batch_rows=1)


def week_start(run_ts: datetime) -> datetime:
    """Return the start of the one-week lookback window used by the traffic reports."""
    return start_of_day(run_ts) - 7 * DAY


def daily_snapshot_times(run_ts: datetime) -> list[datetime]:
    """Return the daily snapshot timestamps in the history reports' 30-day lookback window."""
    return every(DAY, start_of_day(run_ts) - 30 * DAY, start_of_day(run_ts))


class Dataset(Inputs):
    """An input folder and the DataFrames that can be derived from it without warehouse tables."""

    def views(self, strict: bool = False) -> DataFrame:
        return clean_views(self.read(VIEWS), strict)

    def buckets(self) -> DataFrame:
        return traffic.views_5min(self.views())

    def anomalies(
        self, first_run_ts: datetime, last_run_ts: datetime | None = None
    ) -> DataFrame:
        return traffic.anomalies_from_views(self.views(), first_run_ts, last_run_ts)

    def spikes(
        self, first_run_ts: datetime, last_run_ts: datetime | None = None
    ) -> DataFrame:
        return traffic.spikes_from_views(self.views(), first_run_ts, last_run_ts)

    def tallies(self) -> DataFrame:
        return extraction.count_assets_in_views(self.views())

    def assets(self, keys: DataFrame | None = None) -> DataFrame:
        return (
            read_input_assets(self)
            if keys is None
            else filter_by_keys(read_input_assets(self), keys)
        )

    def queue(self) -> DataFrame:
        return dimensions.assessment_queue(self.tallies(), self.assets())

    def fetches(self) -> DataFrame:
        return content.build_fetch_log(self.read(FETCHES))

    def findings(self) -> DataFrame:
        return dimensions.analyst_findings(self.read(LABELS))

    def suspects(self) -> DataFrame:
        return signals.suspect_domains(self.assets())

    def signals(self, run_ts: datetime) -> DataFrame:
        return signals.domain_signals(self.assets(), self.spikes(run_ts), run_ts)

    def snapshots(self, *snapshot_times: datetime) -> DataFrame:
        return replay.signal_snapshots(
            self.read(VERDICTS), self.assets(), snapshot_times
        )


def build_warehouse_with_signals(
    spark: SparkSession, folder: str, run_ts: datetime
) -> Warehouse:
    """Create a scratch warehouse with the traffic run and signals snapshot for ``run_ts``."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    store_runs(data.anomalies(run_ts), warehouse, run_ts, run_ts)
    run_domain_signals(data.assets(), warehouse, run_ts)
    return warehouse
