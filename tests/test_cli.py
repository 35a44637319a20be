"""Tests for the CLI and the settings file. The page and message data are synthetic."""

from __future__ import annotations

import pytest

from tests.support import DAY, HOUR, MINUTE, T, image, message, rows, verdict, view
from threatflow import AnomalyRule, Settings, Warehouse
from threatflow.cli import COMMANDS, main

LOGO_URL = "https://a.test/logo.png"
TABLES = {
    "raw_domains_views": [view("a.test", T - MINUTE, html="<img src=logo.png>")] * 5
    + [view("a.test", T - DAY)],
    "raw_sms": [message(1, "see a.test")],
    "dim_images": [image(LOGO_URL, 0.9, ["a.test"])],
    "asset_verdicts": [verdict(1, "image", LOGO_URL, 0.9, T - DAY)],
}


def test_settings_are_read_from_toml():
    text = "suspicious_score = 1\nlateness = { hours = 6 }\n[anomaly]\nmin_views = 5"
    expected = Settings(
        AnomalyRule(min_views=5), lateness=6 * HOUR, suspicious_score=1.0
    )
    assert Settings.from_toml(text) == expected
    assert Settings.from_toml("prune_by_view_date = true").prune_by_view_date
    parsed = Settings.from_toml(
        "scoring_capacity = 9\ndimensions_as_of = 2024-01-30T12:10:00Z"
    )
    assert parsed == Settings(scoring_capacity=9, dimensions_as_of=T)
    with pytest.raises(ValueError, match="latenes"):
        Settings.from_toml("latenes = 3")


def test_every_command_runs_with_settings_file(spark, dataset, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[anomaly]\nmin_views = 5")
    location = str(tmp_path / "warehouse")
    values = {
        "--input": dataset(**TABLES).folder,
        "--warehouse": location,
        "--first": "2024-01-30T12:05",
        "--last": "2024-01-30T12:10",
        "--scorer": "threatflow.queries.common:KEYWORD_SCORER",
        "stream": "sms",
        "query": "suspect_domains",
    }
    for name, (_, options) in COMMANDS.items():
        values["--output"] = str(tmp_path / name)
        values["--run-ts"] = (
            "2024-01-31" if name == "history" else "2024-01-30T13:10+01:00"
        )
        args = [
            f"{o}={values[o]}" if o[0] == "-" else values[o]
            for o in options
            if o in values
        ]
        main(["--settings", str(settings_path), name, *args])

    warehouse = Warehouse(spark, location)
    assert rows(warehouse.blocklist.read(), "domain", "severity") == [
        ("a.test", "critical")
    ]
    assert rows(warehouse.live_sms.read(), "sms_id", "severity") == [(1, "high")]
    assert rows(warehouse.domain_history.read(), "domain", "is_current") == [
        ("a.test", True)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "query"))) == [("a.test", 0.9)]


def test_checked_stream_reads_files_only_after_validation(spark, dataset, tmp_path):
    io_args = ["--input", dataset(**TABLES).folder, "--warehouse", str(tmp_path)]

    def run_and_get_decisions():
        main(["stream", "sms", "--checked", *io_args])
        return rows(
            Warehouse(spark, str(tmp_path)).live_sms.read(), "sms_id", "should_block"
        )

    for job in ("traffic", "signals"):
        main([job, *io_args, "--run-ts", "2024-01-30T12:10"])
    assert run_and_get_decisions() == []
    main(["stream", "deliveries", *io_args])
    assert run_and_get_decisions() == [(1, True)]
    with pytest.raises(SystemExit, match="--checked is for"):
        main(["stream", "deliveries", "--checked", *io_args])


def test_views_and_domain_signals_streams_support_checked_flag(
    spark, dataset, tmp_path
):
    io_args = ["--input", dataset(**TABLES).folder, "--warehouse", str(tmp_path)]
    for watcher, stream in (
        ("deliveries", "views"),
        ("verdict-deliveries", "domain-signals"),
    ):
        main(["stream", watcher, *io_args])
        main(["stream", stream, "--checked", *io_args])
    main(["recheck", *io_args])
    warehouse = Warehouse(spark, str(tmp_path))
    assert rows(warehouse.buckets.read(), "views", "unique_users") == [(1, 1), (5, 1)]
    assert rows(warehouse.live_domains.read()) == [("a.test", 1, 0, 0.9)]


def test_check_inputs_fails_when_inputs_are_not_ready(dataset):
    with pytest.raises(SystemExit, match="not ready"):
        main(
            [
                "check-inputs",
                "--input",
                dataset().folder,
                "--run-ts",
                "2024-01-30T12:10",
            ]
        )
