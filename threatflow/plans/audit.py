"""Point-in-time audits: the evidence ledger and replays from the stored tables.

Both use the time each placement (asset-domain pair) first became known, so a domain discovered
later never leaks into an earlier state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.operators import dimensions, ledger, replay
from threatflow.operators.dimensions import ASSET_KEY, VERDICT_COLUMNS
from threatflow.plans.assets import add_placements, open_dimensions
from threatflow.session import materialize, run_concurrently
from threatflow.sources.inputs import CYCLE_RUNS, VERDICTS, Inputs
from threatflow.sources.landing import read_validated_table
from threatflow.sources.warehouse import Warehouse


def read_all_verdicts(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Union external and internal verdicts. External verdicts take precedence on timestamp ties.

    An audit of incomplete verdicts would be misleading, so any invalid file raises ``InputError``.
    """
    internal_verdicts = (
        warehouse.attempts.read()
        .filter("failure IS NULL")
        .withColumn("verdict_id", lit(None))
    )
    columns = [*ASSET_KEY, "verdict_id", *VERDICT_COLUMNS]
    return (
        read_validated_table(inputs, VERDICTS)
        .select(columns)
        .union(internal_verdicts.select(columns))
    )


def record_placements(
    inputs: Inputs,
    sighting_counts: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Store every placement that is listed in the dimensions or was sighted by ``run_ts``."""
    known_sightings, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(sighting_counts.filter(dimensions.is_known_at(run_ts))),
        lambda: open_dimensions(inputs, warehouse, run_ts, settings),
    )
    add_placements(warehouse.assets, known_sightings)


def run_evidence_ledger(
    inputs: Inputs,
    sighting_counts: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Store the placements and overwrite the evidence ledger with its state as of ``run_ts``.

    Late-arriving verdicts change history, so the ledger is always fully recomputed.
    """
    periods, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            ledger.suspicious_periods(read_all_verdicts(inputs, warehouse), run_ts)
        ),
        lambda: record_placements(inputs, sighting_counts, warehouse, run_ts, settings),
    )
    placements = warehouse.assets.placements.read(periods.select("asset_id", "kind"))
    warehouse.evidence_ledger.replace(
        ledger.evidence_ledger(placements, periods, run_ts)
    )


def replay_signals(
    inputs: Inputs, warehouse: Warehouse, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the suspect domains as of each time, using the verdicts and placements known then."""
    return replay.signal_snapshots(
        *_read_verdicts_and_placements(inputs, warehouse), as_of_times
    )


def replay_audits(
    inputs: Inputs, warehouse: Warehouse, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Like :func:`replay_signals`, but for the latest slot whose run had succeeded by each time."""
    runs = inputs.read(CYCLE_RUNS)
    return replay.snapshot_as_of(
        *_read_verdicts_and_placements(inputs, warehouse), runs, as_of_times
    )


def _read_verdicts_and_placements(
    inputs: Inputs, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Return all verdicts and the placements of assets that were ever flagged as suspicious."""
    verdicts = read_all_verdicts(inputs, warehouse)
    suspicious_keys = verdicts.filter("is_suspicious").select("asset_id", "kind")
    return verdicts, warehouse.assets.placements.read(suspicious_keys)
