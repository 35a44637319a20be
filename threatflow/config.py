"""Thresholds, windows and retention periods, passed to each job as parameters."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import datetime, timedelta

from threatflow.functions.timegrid import start_of_day, subtract_months


@dataclass(frozen=True)
class AnomalyRule:
    """Thresholds for traffic anomaly detection.

    An hour is anomalous if its views reach both ``min_views`` and ``ratio`` times the domain's
    baseline.
    """

    ratio: float = 3.0
    min_views: int = 100
    baseline_days: int = 30


@dataclass(frozen=True)
class SeverityScale:
    """Signal count and threat score thresholds that determine a block's severity."""

    critical_signals: int = 3
    high_score: float = 0.9
    medium_score: float = 0.7


@dataclass(frozen=True)
class Retention:
    """Retention periods for the warehouse tables. Rows exactly at a cutoff are retained."""

    bucket_days: int = 35
    profile_months: int = 12
    anomaly_months: int = 12
    sighting_days: int = 35
    snapshot_days: int = 7

    def bucket_cutoff(self, run_ts: datetime) -> datetime:
        return run_ts - timedelta(days=self.bucket_days)

    def profile_cutoff(self, run_ts: datetime) -> datetime:
        return subtract_months(start_of_day(run_ts), self.profile_months)

    def anomaly_cutoff(self, run_ts: datetime) -> datetime:
        return subtract_months(start_of_day(run_ts), self.anomaly_months)

    def sighting_cutoff(self, run_ts: datetime) -> datetime:
        return start_of_day(run_ts) - timedelta(days=self.sighting_days)

    def snapshot_cutoff(self, run_ts: datetime) -> datetime:
        return run_ts - timedelta(days=self.snapshot_days)


@dataclass(frozen=True)
class Settings:
    """Configurable settings for a deployment.

    Attributes:
        lateness: Allowed lateness for views. Each traffic run recomputes this trailing window.
        prune_by_view_date: Whether a traffic run prunes older ``view_date`` partitions when reading
            its trailing window. Only safe if the source never writes a view to a partition earlier
            than its event date.
        sms_lookback: How long after receipt a message continues to be re-evaluated.
        suspicious_score: Minimum threat score for a newly assessed asset to be suspicious.
        verdict_max_age: Age after which a verdict is due for reassessment.
        fetch_timeout: Download timeout per URL. Downloads that time out are retried.
        refetch_after: Minimum time before a downloaded URL is fetched again.
        scoring_capacity: Maximum number of queued assets the model attempts to score per run.
            Unlimited by default.
        dimensions_as_of: Time from which the domains in the input dimensions are considered known.
            Defaults to the midnight before the run that copies them into the warehouse.
    """

    anomaly: AnomalyRule = AnomalyRule()
    severity: SeverityScale = SeverityScale()
    retention: Retention = Retention()
    lateness: timedelta = timedelta(hours=3)
    prune_by_view_date: bool = False
    sms_lookback: timedelta = timedelta(hours=1)
    suspicious_score: float = 0.5
    verdict_max_age: timedelta = timedelta(days=30)
    fetch_timeout: timedelta = timedelta(minutes=2)
    refetch_after: timedelta = timedelta(days=1)
    scoring_capacity: int | None = None
    dimensions_as_of: datetime | None = None

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from a TOML document, using the defaults for any omitted values.

        Nested settings and durations are TOML tables, e.g. ``lateness = { hours = 6 }``.
        """
        overrides = {}
        for name, value in tomllib.loads(text).items():
            if name not in {field.name for field in fields(cls)}:
                raise ValueError(f"unknown setting {name!r}")
            default = getattr(cls, name)
            if isinstance(default, (bool, float)):
                value = type(default)(value)
            elif default is not None:
                value = type(default)(**value)
            overrides[name] = value
        return cls(**overrides)


DEFAULT_SETTINGS = Settings()
