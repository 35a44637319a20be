"""Scorers backed by Python models, loaded once per task, with errors isolated per asset.

Assets come from untrusted pages, so any of them may cause a model to raise. Such an asset gets a
``failure`` instead of a ``threat_score``, and all others are scored normally. An error while
loading the model fails the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threatflow.operators.dimensions import ASSET_KEY, Scorer
from threatflow.session import get_task_count

Model = Callable[[Sequence[Any]], Iterable[float]]
"""Scores assets given as named tuples of ``kind``, ``asset_id``, ``asset_ref``, ``is_inline``."""

ContentModel = Callable[[Iterator[bytes]], Any]
"""Evaluates one download, streamed as an iterator of parts that it need not fully consume."""

_RESULTS_PER_BATCH = 16


def model_scorer(load_model: Callable[[], Model], batch_rows: int = 256) -> Scorer:
    """Build a scorer that runs the model from ``load_model`` on batches of ``batch_rows`` assets.

    If a batch of several assets fails, each is retried individually to isolate the failures.
    """

    def score_batch(
        model: Model, assets: Sequence[Any]
    ) -> list[tuple[float | None, str | None]]:
        try:
            scores = [
                float(score) for _, score in zip(assets, model(assets), strict=True)
            ]
        except Exception as error:
            if len(assets) == 1:
                return [(None, repr(error))]
            return [
                result for asset in assets for result in score_batch(model, [asset])
            ]
        return [
            (None, "not a number") if math.isnan(score) else (score, None)
            for score in scores
        ]

    def score_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for pdf in pdfs:
            model = load_model() if model is None else model
            batches = batched(pdf.itertuples(index=False, name="Asset"), batch_rows)
            results = [
                result for assets in batches for result in score_batch(model, assets)
            ]
            yield pd.DataFrame(results, columns=["threat_score", "failure"])

    def scorer(queue: DataFrame) -> DataFrame:
        # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
        score_udf = pandas_udf(
            score_partition, "threat_score double, failure string"
        ).asNondeterministic()
        # Inference is expensive relative to row size, so small partitions must not be coalesced.
        repartitioned = queue.drop("threat_score").repartition(
            get_task_count(queue.sparkSession), "asset_id"
        )
        scored = repartitioned.withColumn(
            "scored", score_udf(struct(*ASSET_KEY, "asset_ref", "is_inline"))
        )
        return scored.select(*repartitioned.columns, "scored.*")

    return scorer


def content_scorer(load_model: Callable[[], ContentModel]) -> Scorer:
    """Build a scorer for assets whose ``payload`` is split into one row per ``part``."""

    def load_float_model() -> ContentModel:
        model = load_model()
        return lambda parts: float(model(parts))

    return lambda parts: apply_model_to_parts(
        parts, ASSET_KEY, load_float_model, "threat_score double"
    )


def apply_model_to_parts(
    parts: DataFrame,
    keys: Sequence[str],
    load_model: Callable[[], ContentModel],
    result_ddl: str,
) -> DataFrame:
    """Run a model on each key's ordered payloads, giving a ``result_ddl`` column or a ``failure``.

    Spark's sort spills to disk and Arrow batches are bounded, so a download can exceed task memory.
    """
    outcome_fields = StructType.fromDDL(f"{result_ddl}, failure string")
    schema = StructType([*parts.select(*keys).schema, *outcome_fields])
    row_type = to_arrow_type(schema)

    def evaluate_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        model = None
        rows = (
            row
            for batch in batches
            for row in zip(*batch.select(keys).to_pydict().values(), batch["payload"])
        )
        for key, group in groupby(rows, lambda row: row[:-1]):
            model = load_model() if model is None else model
            try:
                outcome = model(row[-1].as_py() or b"" for row in group), None
            except Exception as error:
                outcome = None, repr(error)
            yield *key, *outcome

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(evaluate_groups(batches), _RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return (
        parts.select(*keys, "part", "payload")
        .repartition(get_task_count(parts.sparkSession), *keys)
        .sortWithinPartitions(*keys, "part")
        .mapInArrow(process_partition, schema)
    )


def keyword_content_model(scores: Mapping[str, float], default: float) -> ContentModel:
    """Build a model that scores by the first matching keyword in ``scores``, even across parts."""
    keywords = {keyword.encode(): score for keyword, score in scores.items()}
    overlap = max(map(len, keywords), default=1)

    def score_content(parts: Iterator[bytes]) -> float:
        matches, buffer = set(), b""
        for part in parts:
            buffer = buffer[-overlap:] + part
            matches.update(keyword for keyword in keywords if keyword in buffer)
        return next(
            (score for keyword, score in keywords.items() if keyword in matches),
            default,
        )

    return score_content
