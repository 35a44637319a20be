"""Select the asset URLs that need fetching and download them across the cluster."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from threatflow.config import DEFAULT_SETTINGS
from threatflow.functions.domains import url_host
from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.dimensions import is_stale
from threatflow.session import get_task_count
from threatflow.sources import schemas, web

cloudpickle.register_pickle_by_value(web)

Downloader = Callable[[str, float], Iterable[web.DownloadPart]]
"""Takes a URL and a timeout in seconds, and returns the parts of the download."""

# Maximum number of parts that a task buffers at a time, excluding those still in flight.
_PARTS_PER_BATCH = 32


def select_due_urls(
    queue: DataFrame,
    assets: DataFrame,
    recent_downloads: DataFrame,
    run_ts: datetime,
    max_age: timedelta = DEFAULT_SETTINGS.verdict_max_age,
) -> DataFrame:
    """Return the distinct web URLs that are ``queued`` for a first verdict or have a ``stale`` one.

    ``queued`` takes precedence. A URL in ``recent_downloads`` is retried only if its download
    timed out or failed.
    """
    queued = queue.filter("script_type IS DISTINCT FROM 'inline'")
    stale = assets.filter(is_stale(run_ts, max_age)).filter("is_inline IS NOT true")
    completed = recent_downloads.filter(
        "outcome NOT IN ('partial', 'timeout', 'failed')"
    )
    return (
        queued.selectExpr("asset_ref AS url", "true AS is_queued")
        .union(stale.selectExpr("asset_ref", "false"))
        .filter(url_host("url") != "")
        .groupBy("url")
        .agg(expr("if(bool_or(is_queued), 'queued', 'stale') AS reason"))
        .join(completed, "url", "left_anti")
    )


def fetch_urls(
    due_urls: DataFrame,
    run_ts: datetime,
    timeout: timedelta = DEFAULT_SETTINGS.fetch_timeout,
    downloader: Downloader = web.download,
    connections_per_host: int = 16,
    hosts_per_task: int = 16,
) -> DataFrame:
    """Download each URL and return one row per ``part``. Failures are returned as rows, not raised.

    Each host's URLs are hashed into ``connections_per_host`` buckets. A task fetches from several
    hosts concurrently, but sends one request at a time to each. A large host is therefore fetched
    in parallel, but never by the whole cluster at once.
    """
    schema = pa.schema(
        {
            "url": pa.string(),
            "reason": pa.string(),
            "part": pa.int32(),
            "outcome": pa.string(),
            "http_status": pa.int32(),
            "payload": pa.binary(),
            "content_id": pa.string(),
        }
    )

    def fetch_host(host_rows: list[dict[str, Any]]) -> Iterator[dict[str, Any]]:
        for row in host_rows:
            for part_index, part in enumerate(
                downloader(row["url"], timeout.total_seconds())
            ):
                yield row | part._asdict() | {"part": part_index}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_host = defaultdict(list)
            for row in batch.to_pylist():
                rows_by_host[row["host"]].append(row)
            parts = web.iterate_concurrently(
                map(fetch_host, rows_by_host.values()), hosts_per_task
            )
            for part_batch in batched(parts, _PARTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(part_batch, schema)

    # Downloads are slow relative to their row count, so Spark must not coalesce small partitions.
    num_partitions = get_task_count(due_urls.sparkSession)
    bucket = pmod(xxhash64("url"), connections_per_host)
    return (
        due_urls.withColumn("host", url_host("url"))
        .repartition(num_partitions, "host", bucket)
        .mapInArrow(
            fetch_partition,
            schemas.to_ddl({name: schemas.DOWNLOADS[name] for name in schema.names}),
        )
        .withColumn("fetched_ts", timestamp_lit(run_ts))
        .withColumn("fetch_id", xxhash64("url", "fetched_ts"))
        .select(*schemas.DOWNLOADS)
    )
