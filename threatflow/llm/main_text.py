"""Main text extraction from HTML pages using per-host voting on DOM paths.

Scoring a page in isolation can select the wrong container, such as a comment thread that is longer
than the article. Pages on the same host share templates, so the path that most of them select is
more reliable.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    length,
    lower,
    regexp_extract,
)

from threatflow.llm.batches import with_arrow_columns, sanitize_text, unique_column_name
from threatflow.llm.page_layout import Page
from threatflow.operators.skew import lookup_join, skew_join
from threatflow.session import materialize


def select_host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return the content ``paths`` for each ``host``, ordered by descending votes, then by name.

    Each page votes for the generalised path of its best container. A path needs ``min_votes`` and
    ``min_share`` of its host's votes, so at most ``1 / min_share`` are selected per host, one for
    each main template. If most pages voting for a path also share its detailed form, that form is
    listed just before it. Votes are aggregated map-side, so large hosts do not cause skew. Pages
    without a host or text are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    page_paths_df = with_arrow_columns(
        pages.select(_host().alias("host"), "html").filter("host != ''"),
        "path string, detailed string",
        _find_best_paths,
        sanitize_text("html"),
    )
    votes_df = materialize(
        page_paths_df.filter("path IS NOT NULL")
        .groupBy("host", "path", "detailed")
        .agg(count("*").alias("voters"))
        .groupBy("host", "path")
        .agg(F.sum("voters").alias("votes"), expr("max((voters, detailed)) AS top"))
        .selectExpr(
            *("host", "votes"),
            "if(2 * top.voters > votes, array(top.detailed, path), array(path)) AS forms",
        )
    )
    host_totals_df = votes_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    return (
        skew_join(votes_df.filter(col("votes") >= min_votes), host_totals_df, ["host"])
        .filter(col("votes") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(expr("flatten(sort_array(collect_list((-votes, forms))).forms) AS paths"))
        .withColumn("paths", array_distinct("paths"))
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Add the main content of each row's full ``html`` as ``text``, and its length as ``n_chars``.

    Text comes from the first host path that matches the page, falling back to the page's best
    container. ``host_paths`` is the output of :func:`select_host_paths`, computed from ``pages`` by
    default. Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are removed. Character references are decoded, and each block becomes one line
    with its whitespace collapsed.

    A page with null HTML or no main content gets an empty string. A page with a null ``url`` uses
    only its own container scores, with ties going to the first container. Duplicate rows are
    preserved and each counts as a vote. Existing ``text`` and ``n_chars`` columns are overwritten,
    and all others are kept. Empty input returns an empty DataFrame.
    """
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    host_paths_df = select_host_paths(pages) if host_paths is None else host_paths
    joined_df = lookup_join(
        pages.withColumn(host_col, _host()),
        host_paths_df.select("host", "paths").toDF(host_col, paths_col),
        [host_col],
        "left",
    )
    extracted_df = with_arrow_columns(
        joined_df, "text string", _extract_texts, sanitize_text("html"), col(paths_col)
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long")).drop(
        host_col, paths_col
    )


def _host() -> Column:
    """Extract the lowercase host from ``url``, or an empty string if there is none."""
    host_pattern = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*+)"
    return lower(regexp_extract(sanitize_text("url"), host_pattern, 1))


def _find_best_paths(pages: pa.Array) -> dict[str, list[str | None]]:
    best_containers = (Page(html).container() for html in pages.to_pylist())
    paths = [container and container.paths() for container in best_containers]
    return {
        "path": [page_paths and page_paths.general for page_paths in paths],
        "detailed": [page_paths and page_paths.detailed for page_paths in paths],
    }


def _extract_texts(pages: pa.Array, paths: pa.Array) -> dict[str, list[str]]:
    host_paths = [page_paths or () for page_paths in paths.to_pylist()]
    pages_with_paths = zip(map(Page, pages.to_pylist(), host_paths), host_paths)
    return {
        "text": [
            page.text(page.container(page_paths))
            for page, page_paths in pages_with_paths
        ]
    }
