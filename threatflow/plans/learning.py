"""Jobs that train and save the classifiers, and loaders that turn saved models into scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from threatflow.models import classifiers
from threatflow.operators.dimensions import (
    ASSET_KEY,
    Scorer,
    explode_asset_domains,
    scorer_per_kind,
    with_inline_flag,
)
from threatflow.operators.extraction import fingerprint
from threatflow.session import materialize

CLASSIFIERS = {
    "image": classifiers.IMAGE_CLASSIFIER,
    "image_content": classifiers.IMAGE_CONTENT_CLASSIFIER,
    "script": classifiers.SCRIPT_CLASSIFIER,
    "domain_name": classifiers.DOMAIN_NAME_CLASSIFIER,
}


def train_asset_model(
    kind: str, assets: DataFrame, queue: DataFrame, findings: DataFrame, model_dir: str
) -> DataFrame:
    """Train a model for one asset kind, save it in ``model_dir`` and score all such assets."""
    feature_cols = [*ASSET_KEY, *CLASSIFIERS[kind].columns]
    candidates = (
        assets.select(*feature_cols)
        .unionByName(with_inline_flag(queue).select(*feature_cols))
        .filter(col("kind") == kind)
        .join(findings, ASSET_KEY, "left")
        .withColumn("held_out", classifiers.is_held_out(col("asset_id")))
    )
    return _train_and_score(kind, candidates, "is_malicious", model_dir)


def train_image_content_model(
    contents: DataFrame, assets: DataFrame, findings: DataFrame, model_dir: str
) -> DataFrame:
    """Train an image content model, save it in ``model_dir`` and score all ``contents``.

    The label is the image's finding, falling back to its stored flag.
    """
    labels = (
        assets.select(*ASSET_KEY, "is_suspicious")
        .join(findings, ASSET_KEY, "full")
        .filter("kind = 'image'")
        .selectExpr(
            "asset_id",
            "is_malicious",
            "coalesce(is_malicious, is_suspicious) AS is_bad",
        )
    )
    candidates = contents.join(labels, "asset_id", "left").withColumn(
        "held_out", classifiers.is_held_out(col("asset_id"))
    )
    return _train_and_score("image_content", candidates, "is_bad", model_dir)


def train_domain_name_model(
    assets: DataFrame, views: DataFrame, model_dir: str
) -> DataFrame:
    """Train a domain name model, save it in ``model_dir`` and score all asset and view domains."""
    asset_domains = explode_asset_domains(assets).selectExpr(
        "domain", "is_suspicious <=> true AS is_flagged"
    )
    domains = (
        asset_domains.unionByName(views.select("domain"), allowMissingColumns=True)
        .filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(bool_or("is_flagged").alias("is_suspect"))
        .withColumn("held_out", classifiers.is_held_out(fingerprint("domain")))
    )
    return _train_and_score("domain_name", domains, "is_suspect", model_dir)


def load_model(name: str, model_dir: str) -> Scorer:
    """Load one of the :data:`CLASSIFIERS` from ``model_dir``."""
    return CLASSIFIERS[name].load(f"{model_dir}/{name}")


def load_scorer(model_dir: str) -> Scorer:
    """Load the image and script models as a single scorer for the assessment job."""
    return scorer_per_kind(
        image=load_model("image", model_dir), script=load_model("script", model_dir)
    )


def _train_and_score(
    name: str, df: DataFrame, label_col: str, model_dir: str
) -> DataFrame:
    """Train and save a model, then score with the reloaded copy so scores match later inference."""
    df = materialize(df)
    CLASSIFIERS[name].train(df.filter("NOT held_out"), label_col, f"{model_dir}/{name}")
    return load_model(name, model_dir)(df)
