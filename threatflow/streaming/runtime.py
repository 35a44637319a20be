"""Helpers for starting streaming queries that write to warehouse tables.

On restart, Spark replays the last uncommitted batch. Every batch handler in this package is
therefore idempotent: processing a batch twice leaves the same rows as processing it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from threatflow.functions.timegrid import seconds, add_duration
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming.feeds import ANNOUNCED_RUN_COLUMN, ValidatedFeed, StreamSource


def start_stream(
    name: str,
    sources: Sequence[StreamSource],
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    every: timedelta | None,
    output_mode: str = "append",
    corrections: bool = True,
) -> StreamingQuery:
    """Pass each batch and its id to ``process_batch``, resuming from the checkpoint for ``name``.

    ``every`` is the trigger interval. If it is unset, the query processes available data and stops.
    Each batch is the union of all ``sources``, with missing columns filled with nulls. Streams that
    accumulate totals must disable ``corrections`` to avoid double-counting the replaced files of a
    validated feed.
    """
    spark = warehouse.spark
    view_name = f"{warehouse.database}_{name}"
    feeds = [source for source in sources if isinstance(source, ValidatedFeed)]
    stream_df = _union_by_name(
        src.announcements() if isinstance(src, ValidatedFeed) else src
        for src in sources
    )

    def load_feed_rows(batch_df: DataFrame, batch_id: int) -> DataFrame:
        direct_df = batch_df.filter(col(ANNOUNCED_RUN_COLUMN).isNull()).drop(
            ANNOUNCED_RUN_COLUMN
        )
        feed_dfs = (
            feed.rows_of(feed.take(batch_df, name, batch_id), corrections)
            for feed in feeds
        )
        return _union_by_name([*feed_dfs, direct_df])

    # Batches belong to a cloned session, where stateful queries disable adaptive query execution.
    # A global temp view passes the batch to the warehouse session, which can split skewed joins.
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            shared_df = spark.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            process_batch(
                load_feed_rows(shared_df, batch_id) if feeds else shared_df, batch_id
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    trigger_options = (
        {"processingTime": f"{seconds(every)} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(view_name)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger_options)
        .foreachBatch(run_batch)
        .start()
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_watermark_guard(
    source: DataFrame, reference_ts: Column, column: str
) -> DataFrame:
    """Return an empty stream that holds the watermark on ``column`` just below ``reference_ts``.

    Event times come from clients, so a single clock set in the future would advance the watermark
    past all other open windows. Spark uses the minimum of a query's watermarks, so a union with
    this stream caps the watermark at a trusted timestamp, such as ingestion time.
    """
    timestamps = source.select(
        add_duration(reference_ts, -timedelta(milliseconds=1)).alias(column)
    )
    return timestamps.withWatermark(column, "0 seconds").filter(col(column).isNull())
