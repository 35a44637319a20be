"""Detect copies of protected brand logos, even rescaled or faded, and the domains serving them.

Each picture is downsampled to an 8x8 grid of mean brightness in the task that reads it, so pixel
data is never shuffled. Grids are compared by Pearson correlation.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.extraction import fingerprint
from threatflow.operators.skew import lookup_join, skew_join
from threatflow.session import materialize

SIDE = 8
# Approximate number of pictures and logos compared per task. Their grids take 25 MB and 1 MB.
PICTURES_PER_TILE = 50_000
LOGOS_PER_TILE = 2_000
_PICTURES_PER_PRODUCT = 2_000

_IS_USABLE = (
    "width > 0 AND height > 0 AND channels IN (1, 3) "
    "AND length(pixels) = double(width) * height * channels"
)


def latest_picture_grids(pictures: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``grid`` of each URL's latest valid picture, with the URL's hash as ``asset_id``.

    Grids are normalized to zero mean and unit norm, and are null for blank or too-small pictures.
    Older pictures are also downsampled only if filtering them out first would shuffle their pixels.
    """

    def ensure_grid(df: DataFrame) -> DataFrame:
        return (
            df
            if "grid" in df.columns
            else df.select("picture_id", "url", _picture_grid())
        )

    valid = pictures.where(col("fetched_ts") <= timestamp_lit(as_of)).where(_IS_USABLE)
    latest = valid.groupBy("url").agg(
        F.max(struct("fetched_ts", "picture_id")).alias("newest")
    )
    latest_ids = latest.select("newest.picture_id")
    grids = ensure_grid(
        lookup_join(valid, latest_ids, ["picture_id"], "left_semi", combine=ensure_grid)
    )
    return grids.select("url", "grid", fingerprint("url").alias("asset_id"))


def with_logo_matches(
    picture_grids: DataFrame,
    logos: DataFrame,
    brands: DataFrame,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Add ``copied``: the brand, official domain and similarity of each matching logo.

    The all-pairs comparison is split into tiles of bounded size, so it scales to any number of
    pictures and logos.
    """
    logo_grids = (
        logos.where(_IS_USABLE)
        .select("logo_id", "brand", _picture_grid())
        .join(brands, "brand")
    )
    picture_grids = materialize(picture_grids)
    logo_grids = materialize(logo_grids.where("grid IS NOT NULL"))
    tile_rows = picture_grids.count() // PICTURES_PER_TILE + 1
    tile_cols = logo_grids.count() // LOGOS_PER_TILE + 1
    tiled_pictures = picture_grids.where("grid IS NOT NULL").selectExpr(
        *("asset_id", "grid", f"pmod(xxhash64(asset_id), {tile_rows}) AS tile_row"),
        f"explode(sequence(0L, {tile_cols - 1})) AS tile_column",
    )
    tiled_logos = logo_grids.selectExpr(
        *(
            "brand",
            "official_domain",
            "grid",
            f"explode(sequence(0L, {tile_rows - 1})) AS tile_row",
        ),
        f"pmod(xxhash64(logo_id), {tile_cols}) AS tile_column",
    )

    def to_matrix(table: pa.Table) -> np.ndarray:
        return pc.list_flatten(table["grid"]).to_numpy().reshape(-1, SIDE * SIDE)

    def match_tile(picture_table: pa.Table, logo_table: pa.Table) -> pa.Table:
        results = []
        logo_brands = logo_table.select(["brand", "official_domain"])
        for start in range(0, len(picture_table) + 1, _PICTURES_PER_PRODUCT):
            batch = picture_table.slice(start, _PICTURES_PER_PRODUCT)
            similarities = np.minimum(to_matrix(batch) @ to_matrix(logo_table).T, 1)
            picture_idx, logo_idx = np.nonzero(similarities >= min_similarity)
            pairs = logo_brands.take(logo_idx).append_column(
                "similarity", [similarities[picture_idx, logo_idx]]
            )
            results.append(
                pairs.append_column("asset_id", batch["asset_id"].take(picture_idx))
            )
        return pa.concat_tables(results)

    tile_key = ["tile_row", "tile_column"]
    match_struct = struct("brand", "official_domain", "similarity")
    schema = "brand string, official_domain string, similarity double, asset_id string"
    matches = (
        tiled_pictures.groupBy(tile_key)
        .cogroup(tiled_logos.groupBy(tile_key))
        .applyInArrow(match_tile, schema)
    )
    asset_matches = matches.groupBy("asset_id").agg(
        sort_array(collect_list(match_struct)).alias("copied")
    )
    joined = picture_grids.join(asset_matches, "asset_id", "left")
    return joined.withColumn("copied", coalesce("copied", array()))


def is_official_domain(domain: Column, official_domain: Column) -> Column:
    return (domain == official_domain) | domain.endswith(
        concat(lit("."), official_domain)
    )


def fake_logo_domains(
    sighting_counts: DataFrame, logo_matches: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Count logo-matching images per domain and brand, excluding the brand's official domains."""
    images = sighting_counts.where("kind = 'image' AND domain IS NOT NULL").select(
        "domain", "asset_id"
    )
    return (
        skew_join(
            images, logo_matches.select("asset_id", inline("copied")), ["asset_id"]
        )
        .where(~is_official_domain(col("domain"), col("official_domain")))
        .groupBy("domain", "brand")
        .agg(
            count_distinct("asset_id").alias("images"),
            F.max("similarity").alias("similarity"),
        )
        .join(suspects.selectExpr("domain", "true AS is_suspect"), "domain", "left")
        .fillna(False, "is_suspect")
    )


def _picture_grid() -> Column:
    def downsample(width: int, height: int, channels: int, pixels: bytes) -> np.ndarray:
        """Compute the grid cell means of same-shaped pictures from their concatenated pixels."""
        row_edges, col_edges = (
            -(-np.arange(SIDE + 1) * size // SIDE) for size in (height, width)
        )
        stack = np.frombuffer(pixels, np.uint8).reshape(-1, height, width * channels)
        row_sums = np.add.reduceat(stack, row_edges[:-1], axis=1, dtype=np.int64)
        cell_sums = np.add.reduceat(row_sums, col_edges[:-1] * channels, axis=2)
        return (
            cell_sums / np.outer(np.diff(row_edges), np.diff(col_edges) * channels)
        ).reshape(len(stack), -1)

    @pandas_udf("array<double>")
    def compute_grid(pictures: pd.DataFrame) -> pd.Series:
        cells = np.zeros((len(pictures), SIDE * SIDE))
        for shape, indices in pictures.groupby(
            ["width", "height", "channels"]
        ).indices.items():
            if min(shape[:2]) >= SIDE:
                cells[indices] = downsample(
                    *map(int, shape), b"".join(pictures["pixels"].iloc[indices])
                )
        centred = cells - cells.mean(axis=1, keepdims=True)
        is_blank = np.ptp(cells, axis=1) == 0
        norms = np.linalg.norm(centred, axis=1) + is_blank
        return pd.Series(list(centred / norms[:, None])).mask(is_blank, None)

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    picture = struct("width", "height", "channels", "pixels")
    return compute_grid.asNondeterministic()(picture).alias("grid")
