"""Validate delivered files on arrival, for warehouses that run streams without the batch cycle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from threatflow.functions.timegrid import floor_time, get_time_bounds
from threatflow.plans.intake import FeedValidation
from threatflow.sources.inputs import SMS, VIEWS, Inputs
from threatflow.sources.landing import FAULTS
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming.runtime import start_stream


def watch_deliveries(
    inputs: Inputs,
    warehouse: Warehouse,
    every: timedelta | None = None,
    tables: Sequence[str] = (VIEWS, SMS),
) -> StreamingQuery:
    """Log or quarantine each new or replaced file, so validated feeds receive the valid ones.

    Invalid files never fail the query. The file log supports only one writer at a time, so do not
    run this alongside the batch cycle, which also writes to it.
    """

    def validate_files(batch_df: DataFrame, _batch_id: int) -> None:
        _, now = get_time_bounds(batch_df, "slot_ts")
        for table in tables:
            FeedValidation(
                inputs, warehouse, now, tolerated=FAULTS, table=table
            ).record()

    ticks = inputs.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    slots = ticks.select(floor_time(current_timestamp()).alias("slot_ts"))
    return start_stream("deliveries", [slots], validate_files, warehouse, every)
