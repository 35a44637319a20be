"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.support import (
    DAY,
    HOUR,
    T,
    assert_tables_equal,
    at,
    image,
    rows,
    run_sql,
    script,
    sha256_hex,
    view,
)
from threatflow.operators.content import current_content
from threatflow.plans import assets
from threatflow.plans import learning as jobs
from threatflow.plans.content import score_image_contents
from threatflow.queries import assets_sql, learning
from threatflow.queries.assets import image_content_assessment
from threatflow.queries.common import Dataset


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 30
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def label(kind, ref, is_malicious):
    return {
        "asset_id": sha256_hex(ref),
        "kind": kind,
        "is_malicious": is_malicious,
        "labeled_ts": T,
    }


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (learning.script_threat_model, 0.8),
        (learning.image_url_threat_model, 0.8),
        (learning.domain_name_risk_model, 0.65),
    ],
)
def test_held_out_auc_meets_threshold(spark, data_dir, query, least):
    scored = query(spark, str(data_dir / "sf0.1")).toArrow().to_pandas()
    key_col, label_col, _, score_col = scored.columns[:4]
    assert scored[key_col].is_unique and scored[score_col].between(0, 1).all()
    held_out = scored[scored["held_out"] & scored[label_col].notna()]
    assert roc_auc(held_out[label_col].astype(bool), held_out[score_col]) >= least


def test_image_content_model_predicts_held_out_labels(spark, data_dir, warehouse):
    scored = score_image_contents(Dataset(spark, str(data_dir / "sf0.1")), warehouse, T)
    held_out = (
        scored.where("held_out")
        .select("is_malicious", "threat_score")
        .dropna()
        .toPandas()
    )
    assert roc_auc(held_out["is_malicious"], held_out["threat_score"]) >= 0.7


def test_fetched_queued_images_are_scored_and_known_copies_take_precedence(
    spark, data_dir
):
    data = Dataset(spark, str(data_dir / "sf0.01"))
    assessed = image_content_assessment(spark, data.folder)
    with_copies = assessed.where("known_copies > 0").drop("copied_brand")
    assert_tables_equal(
        with_copies, run_sql(data.folder, assets_sql.IMAGES_JUDGED_BY_COPIES)
    )
    queued = data.queue().where("kind = 'image'")
    fetched = rows(
        queued.join(current_content(data.fetches(), T), "asset_id"), "asset_id"
    )
    assert (
        rows(assessed.dropna(subset=["content_id", "threat_score"]), "image_id")
        == fetched
    )
    assert len(fetched) > with_copies.count() > 0


def test_all_stored_and_queued_assets_are_scored_including_edge_cases(spark, awkward):
    data = Dataset(spark, awkward)
    known = rows(data.assets(), "kind", "asset_id") + rows(
        data.queue(), "kind", "asset_id"
    )
    queries = {
        "script": learning.script_threat_model,
        "image": learning.image_url_threat_model,
    }
    for kind, query in queries.items():
        scores = rows(query(spark, awkward), "asset_id", "threat_score")
        assert [key for key, _ in scores] == sorted(
            key for row_kind, key in known if row_kind == kind
        )
        assert all(0 <= score <= 1 for _, score in scores)


def test_held_out_labels_and_stored_verdicts_do_not_leak_into_scores(spark, dataset):
    bodies = {
        f"{verb}({n})": verb == "steal" for verb in ("steal", "draw") for n in range(40)
    }

    def compute_scores(use_true_labels):
        labels = [
            label(
                "script",
                body,
                truth if use_true_labels or sha256_hex(body) >= "4" else not truth,
            )
            for body, truth in bodies.items()
        ]
        scripts = [
            script(body, float(bodies[body] == use_true_labels), [], True)
            for body in bodies
        ]
        data = dataset(dim_scripts=scripts, asset_labels=labels)
        scored = learning.script_threat_model(spark, data.folder)
        return dict(rows(scored, "asset_id", "threat_score"))

    baseline = compute_scores(True)
    assert all(
        (baseline[sha256_hex(body)] > 0.5) == truth for body, truth in bodies.items()
    )
    assert compute_scores(False) == pytest.approx(baseline, abs=1e-9)


@pytest.mark.parametrize("finding", [None, False, True])
def test_model_without_both_classes_predicts_constant_score(spark, dataset, finding):
    urls = [f"https://site.test/{name}.png" for name in "abcdefgh"]
    data = dataset(
        dim_images=[image(url, None, None) for url in urls],
        asset_labels=[label("image", url, finding) for url in urls],
    )
    scored = learning.image_url_threat_model(spark, data.folder)
    ((score, is_suspicious),) = set(rows(scored, "threat_score", "is_suspicious"))
    assert 0 < score < 1 and is_suspicious == bool(finding)


def test_assessment_job_scores_with_saved_models(dataset, warehouse, tmp_path):
    words = {"login": True, "cat": False}
    urls = {
        f"https://h.test/{word}/{n}": words[word] for word in words for n in range(40)
    }
    data = dataset(
        dim_images=[image(url, None, ["h.test"]) for url in urls],
        dim_scripts=[script(url, None, ["h.test"]) for url in urls],
        asset_labels=[
            label(kind, *pair) for kind in ("image", "script") for pair in urls.items()
        ],
        raw_domains_views=[
            view("h.test", T, html="<img src=/login><script src=/cat></script>")
        ],
    )
    for kind in ("image", "script"):
        jobs.train_asset_model(
            kind, data.assets(), data.queue(), data.findings(), str(tmp_path)
        )
    assets.run_assessment(data, warehouse, T, jobs.load_scorer(str(tmp_path)))
    assessed = assets.read_stored_assets(warehouse).where("threat_score IS NOT NULL")
    assert rows(assessed, "kind", "is_suspicious") == [
        ("image", True),
        ("script", False),
    ]


def test_weekly_seasonal_forecast_beats_flat_baseline(spark, data_dir):
    data = Dataset(spark, str(data_dir / "sf0.1"))
    views = data.views().select("domain", "view_ts").toArrow().to_pandas()
    in_training = views["view_ts"].between(
        at("2023-12-26"), at("2024-01-23"), inclusive="left"
    )
    totals = views["domain"][in_training].value_counts()
    forecast = learning.traffic_baseline_model(spark, data.folder).toArrow().to_pandas()
    busy_domains = totals[totals >= 100].index
    assert dict(forecast["domain"].value_counts()) == dict.fromkeys(busy_domains, 168)

    def error_ratio(hourly):
        model_errors = (hourly["expected_views"] - hourly["actual_views"]) ** 2
        flat_errors = (hourly["domain"].map(totals) / 672 - hourly["actual_views"]) ** 2
        return model_errors.sum() / flat_errors.sum()

    assert error_ratio(forecast) <= 1.0
    assert error_ratio(forecast[forecast["domain"] == totals.index[0]]) <= 0.6


def test_seasonal_model_ignores_single_spike_and_forecast_week(spark, dataset):
    start = at("2023-12-26")
    views = [view("a", start + day * DAY + 9 * HOUR) for day in range(28)] * 50
    views += [view("a", start + 3 * HOUR)] * 5_000 + [
        view("a", start + 28 * DAY + 3 * HOUR)
    ] * 700
    views += (
        [view(None, start)] * 100 + [view("quiet", start)] * 99 + [view("quiet", None)]
    )
    forecast = rows(
        learning.traffic_baseline_model(spark, dataset(raw_domains_views=views).folder)
    )
    assert [row[:2] for row in forecast] == [
        ("a", start + 28 * DAY + n * HOUR) for n in range(168)
    ]
    assert forecast[3][2] == 700 and 0 <= forecast[3][3] < 1
    assert forecast[9][3] == pytest.approx(50, rel=0.1)
