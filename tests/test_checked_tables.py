"""Tests for per-file validation of verdicts and dimensions. All rows and defects are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import HOUR, T, arrow_table, make_df, image, rows, verdict
from threatflow import InputError, Inputs
from threatflow.plans import assets, audit
from threatflow.queries.common import Dataset
from threatflow.sources import schemas
from threatflow.sources.inputs import DIM_IMAGES, VERDICTS
from threatflow.sources.landing import LandingTable, read_validated_table


@pytest.fixture
def in_files(spark, dataset, tmp_path):
    """Return a dataset factory that writes files to one table, keeping its other existing files."""

    def build(table, files, **other_tables):
        (tmp_path / table).mkdir(exist_ok=True)
        for name, content in files.items():
            pq.write_table(content, tmp_path / table / name)
        return Dataset(
            spark, dataset(**other_tables).folder, {table: str(tmp_path / table)}
        )

    return build


def images(*scores):
    return arrow_table(
        schemas.DIM_IMAGES, [image(f"i{s}", s, ["a.test"]) for s in scores]
    )


def test_detects_missing_columns_of_any_type_and_accepts_constant_flags(in_files):
    files = {
        f"no-{name}": images(0.9).drop_columns(name) for name in schemas.DIM_IMAGES
    }
    files["no-two"] = images(0.9).drop_columns(["threat_score", "is_suspicious"])
    valid_files = {
        "all-true": images(0.8, 0.9),
        "all-false": images(0.1),
        "all-null": images(None),
    }
    landing = LandingTable(in_files(DIM_IMAGES, files | valid_files), DIM_IMAGES)
    results = rows(landing.inspect(landing.all_files()), "source_file", "cause")
    assert {Path(file).name: cause for file, cause in results} == {
        **{f"no-{name}": f"lacks the columns {name}" for name in schemas.DIM_IMAGES},
        "no-two": "lacks the columns threat_score, is_suspicious",
        **dict.fromkeys(valid_files),
    }


def test_dimension_is_copied_only_when_all_files_are_valid(in_files, warehouse):
    files = {
        "a": images(0.1),
        "b": images(0.9).drop_columns("is_suspicious"),
        "c": images(),
    }
    with pytest.raises(InputError, match="b: lacks the columns is_suspicious"):
        assets.open_dimensions(in_files(DIM_IMAGES, files), warehouse, T)
    assert warehouse.assets.rows.is_new()
    assets.open_dimensions(in_files(DIM_IMAGES, {"b": images(0.9)}), warehouse, T)
    assert rows(warehouse.dim_images.read(), "is_suspicious") == [(False,), (True,)]


def test_non_parquet_dimension_is_validated_by_its_catalog_schema(spark, warehouse):
    images_df = make_df(spark, schemas.DIM_IMAGES, images(0.1, 0.9).to_pylist())
    table_name = f"{warehouse.database}.{DIM_IMAGES}"
    images_df.write.option("maxRecordsPerFile", 1).saveAsTable(
        table_name, format="json"
    )
    assert (
        read_validated_table(
            Inputs(spark, f"catalog:{warehouse.database}"), DIM_IMAGES
        ).count()
        == 2
    )


def test_invalid_verdict_file_is_skipped_by_merge_but_fails_audit(in_files, warehouse):
    def make_image_verdict_table(verdict_id, url, score):
        record = verdict(verdict_id, "image", url, score, T - HOUR)
        return arrow_table(schemas.INPUTS[VERDICTS], [record])

    def run_merge(**files):
        data = in_files(
            VERDICTS, files, dim_images=[image(url, 0.9, ["a.test"]) for url in "ab"]
        )
        assets.run_verdict_merge(data, data.tallies(), warehouse, T)
        return data, rows(
            warehouse.dim_images.read(), "image_url", "threat_score", "is_suspicious"
        )

    invalid_table = make_image_verdict_table(2, "b", 0.7).drop_columns("is_suspicious")
    data, image_rows = run_merge(
        a=make_image_verdict_table(1, "a", 0.1), b=invalid_table
    )
    assert image_rows == [("a", 0.1, False), ("b", 0.9, True)]
    assert rows(warehouse.quarantined_verdict_files.read(), "outcome") == [
        ("missing_column",)
    ]
    with pytest.raises(InputError, match="lacks the columns is_suspicious"):
        audit.replay_signals(data, warehouse, [T])

    data, image_rows = run_merge(b=make_image_verdict_table(2, "b", 0.7))
    assert image_rows == [("a", 0.1, False), ("b", 0.7, True)]
    assert warehouse.quarantined_verdict_files.read().isEmpty()
    assert rows(audit.replay_signals(data, warehouse, [T]), "max_threat") == [(0.7,)]
