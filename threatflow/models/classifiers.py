"""Script, image and domain name classifiers using logistic regression on hashed tokens.

Tokenization uses column expressions over the full text, and feature hashing needs no vocabulary.
Training and scoring therefore run on the executors without Python, and the model size is fixed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from threatflow.functions.arrays import distinct_non_null
from threatflow.functions.domains import url_host
from threatflow.functions.text import char_ngrams, words
from threatflow.operators.dimensions import Scorer
from threatflow.operators.logos import is_official_domain
from threatflow.session import materialize


@dataclass(frozen=True)
class Classifier:
    """Training and scoring configuration for one type of model.

    Attributes:
        tokens: returns a column expression with each row's features as an array of strings.
        columns: the input columns that ``tokens`` reads.
        score_column: the output column for the predicted probability.
        penalty: the L2 regularization strength, relative to a single example's loss.
    """

    tokens: Callable[[], Column]
    columns: tuple[str, ...]
    score_column: str
    buckets: int = 2**16
    penalty: float = 3.0
    iterations: int = 20

    def train(self, examples: DataFrame, label_column: str, path: str) -> None:
        """Train on rows with a non-null boolean ``label_column`` and save to a new ``path``.

        If either class has no examples, the model predicts a constant.
        """
        labelled_df = examples.filter(col(label_column).isNotNull())
        labelled_df = labelled_df.select(
            col(label_column).cast("double").alias("label"), self._tokens()
        )
        training_df = materialize(self._hashed(labelled_df))
        total_count, positive_count = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if positive_count in (0, total_count):
            # Use three examples without tokens, two of them in the observed class (benign if none).
            placeholder_df = examples.sparkSession.range(3, numPartitions=1).selectExpr(
                f"double(id < {2 if positive_count else 1}) AS label",
                "array_repeat('', 0) AS tokens",
            )
            training_df = self._hashed(placeholder_df)
        estimator = LogisticRegression(
            regParam=self.penalty / max(total_count, 1),
            maxIter=self.iterations,
            standardization=False,
        )
        estimator.fit(training_df).save(path)

    def load(self, path: str) -> Scorer:
        """Load a saved model and return a function that adds ``score_column`` to a DataFrame."""
        model = LogisticRegressionModel.load(path)

        def score(df: DataFrame) -> DataFrame:
            scored_df = model.transform(self._hashed(df.select("*", self._tokens())))
            probability = vector_to_array(col("probability"))[1]
            return scored_df.select(*df.columns, probability.alias(self.score_column))

        return score

    def _tokens(self) -> Column:
        return self.tokens().alias("tokens")

    def _hashed(self, df: DataFrame) -> DataFrame:
        hasher = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=self.buckets,
            binary=True,
        )
        return hasher.transform(df).drop("tokens")


def _prefix_tokens(**groups: Column) -> Column:
    """Concatenate token arrays, prefixed by group name so that e.g. host and path words differ."""

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return concat(*(add_prefix(prefix, tokens) for prefix, tokens in groups.items()))


def _name_shape(hostname: Column) -> Column:
    """Return a hostname's shape, such as ``a0a-a.a``, which captures digits and subdomain depth."""
    return regexp_replace(regexp_replace(hostname, r"\p{L}+", "a"), "[0-9]+", "0")


def _url_tokens(url: Column) -> Column:
    host = url_host(url)
    return _prefix_tokens(
        host=words(host),
        shape=array(_name_shape(host)),
        path=words(regexp_replace(url, r"(?i)^https?://[^/?#]*", "")),
    )


def _script_tokens() -> Column:
    asset_ref = col("asset_ref")
    code_tokens = _prefix_tokens(code=array_append(words(asset_ref), ""))
    return when(col("is_inline"), code_tokens).otherwise(_url_tokens(asset_ref))


def _image_tokens() -> Column:
    domains = distinct_non_null("domains")
    domain_count_bucket = floor(log2(size(domains) + 1)).cast("string")
    domain_tokens = _prefix_tokens(
        site=words(array_join(domains, " ")), reach=array(domain_count_bucket)
    )
    return concat(_url_tokens(col("asset_ref")), domain_tokens)


def _content_tokens() -> Column:
    """Build tokens from an image's raw bytes and visual features, either of which may be null."""

    def empty_if_null(tokens: Column) -> Column:
        return coalesce(tokens, array())

    def build_official_domain_token(logo: Column) -> Column:
        return is_official_domain(url_host("url"), logo["official_domain"]).cast(
            "string"
        )

    grid_bits = array_join(transform("grid", lambda cell: (cell > 0).cast("int")), "")
    bit_chunks = regexp_extract_all(grid_bits, lit(".{16}"), 0)
    return _prefix_tokens(
        content=array_compact(array("content_id")),
        bytes=empty_if_null(col("byte_grams").cast("array<string>")),
        motif=empty_if_null(
            transform(bit_chunks, lambda bits, index: concat_ws(":", index, bits))
        ),
        own_logo=empty_if_null(transform("copied", build_official_domain_token)),
    )


def _name_tokens() -> Column:
    domain = col("domain")
    return _prefix_tokens(
        word=words(domain),
        shape=array(_name_shape(domain)),
        part=char_ngrams(concat(lit("."), domain, lit(".")), 5),
    )


SCRIPT_CLASSIFIER = Classifier(
    _script_tokens, ("asset_ref", "is_inline"), "threat_score"
)
IMAGE_CLASSIFIER = Classifier(_image_tokens, ("asset_ref", "domains"), "threat_score")
IMAGE_CONTENT_CLASSIFIER = Classifier(
    _content_tokens,
    ("url", "content_id", "byte_grams", "grid", "copied"),
    "threat_score",
    2**20,
)
DOMAIN_NAME_CLASSIFIER = Classifier(
    _name_tokens, ("domain",), "name_risk", penalty=30.0
)


def is_held_out(hex_id: Column) -> Column:
    """Return whether a hash is in the deterministic 25% holdout set used for model evaluation."""
    return hex_id.rlike("^[0-3]")
