"""Tests that each task sorts a bounded number of pages, regardless of row group size."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import DAY, HOUR, T, rows, view
from threatflow import Inputs, Warehouse, session
from threatflow.plans import assets
from threatflow.plans.intake import validate_view_files


@pytest.fixture
def sorted_by_task(monkeypatch) -> list[int]:
    """Record the number of pages each task sorts before the shuffle."""
    sizes, split_like = [], assets.split_like

    def split_like_spy(pages, *args):
        with session.bounded_scans(pages.sparkSession, assets.SEARCHED_BYTES_PER_TASK):
            task_counts = pages.groupBy(spark_partition_id()).count()
            sizes.extend(size for (size,) in rows(task_counts, "count"))
        return split_like(pages, *args)

    monkeypatch.setattr(assets, "split_like", split_like_spy)
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 100)
    monkeypatch.setattr(assets, "SORTED_PAGES_PER_TASK", 400, raising=False)
    return sizes


def stage_and_read_assets(inputs: Inputs) -> list[tuple]:
    warehouse = Warehouse.scratch(inputs.spark)
    assets.extract_new_pages(
        validate_view_files(inputs, warehouse), T, then=lambda _: None
    )
    return rows(warehouse.extracted_assets.read())


def write_single_file_input(dataset, row_group: int) -> tuple[Inputs, int]:
    """Write 1,000 pages with the given row group size and return the inputs and file size."""
    pages = [view("a", T - HOUR, html=f"<img src={n**9}>") for n in range(1_000)]
    data = dataset(raw_domains_views=pages)
    file = Path(data.path("raw_domains_views"))
    pq.write_table(pq.read_table(file), file, row_group_size=row_group)
    return data, file.stat().st_size


def test_large_row_group_is_split_across_sort_tasks(dataset, sorted_by_task):
    data, _ = write_single_file_input(dataset, row_group=1_000)
    assert len(stage_and_read_assets(data)) == 1_000
    assert sorted_by_task == [100] * 10


def test_small_row_groups_are_not_rewritten(dataset, sorted_by_task, monkeypatch):
    data, file_size = write_single_file_input(dataset, row_group=50)
    monkeypatch.setattr(assets, "SEARCHED_BYTES_PER_TASK", file_size // 10)
    monkeypatch.setattr(
        assets, "in_short_files", lambda *_: pytest.fail("written"), raising=False
    )
    assert len(stage_and_read_assets(data)) == 1_000
    assert max(sorted_by_task) <= 400


def test_rewriting_to_small_files_preserves_extracted_assets(
    spark, dataset, awkward, monkeypatch
):
    # Synthetic pages with deliberately malformed markup.
    pages = [
        None,
        "",
        "<p>",
        "<img\rsrc='a\r\nb'><script>\rx\r\ny</script><img src=//c/d>",
    ]
    edge_cases = [
        view(site, T - n * DAY, html=p)
        for n, p in enumerate(pages)
        for site in ("a", "", None)
    ]
    no_assets = [view("a", T, html="<p>")] * 4
    inputs_with_assets = (
        dataset(raw_domains_views=edge_cases * 2),
        Inputs(spark, awkward),
    )
    for inputs in (*inputs_with_assets, dataset(raw_domains_views=no_assets)):
        expected = stage_and_read_assets(inputs)
        with monkeypatch.context() as patch:
            patch.setattr(
                assets, "PAGES_PER_TASK", inputs.read("raw_domains_views").count() // 3
            )
            patch.setattr(assets, "SORTED_PAGES_PER_TASK", 1, raising=False)
            assert stage_and_read_assets(inputs) == expected
        assert bool(expected) == (inputs in inputs_with_assets)


def test_temporary_folder_is_deleted_after_failure(spark):
    with pytest.raises(RuntimeError, match="^5$"), session.temporary_folder(
        spark
    ) as folder:
        raise RuntimeError(session.in_short_files(spark.range(5), folder, 2).count())
    assert session.get_file_status(spark, folder) is None
