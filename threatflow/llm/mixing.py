"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame operations.

A source's target implies a fractional number of copies of each document. Rounding these
independently would add sampling error to the total. The pivotal method (Deville and Tillé, 1998)
instead pairs two fractions and randomly transfers mass between them until one is 0 or 1, preserving
their exact sum in words and each one's expectation. Residuals are combined by tree reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from threatflow.llm.batches import unique_column_name
from threatflow.llm.words import WORD_PATTERN
from threatflow.operators.skew import lookup_join, with_global_row_number, skew_join
from threatflow.session import materialize

FAN_IN = 128


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code-point order, null last."""
    sources_df = docs.select("source").distinct()
    ranked_df = with_global_row_number(
        sources_df, [col("source").asc_nulls_last()], "rank"
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked_df.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to sample, without shuffling the text column.

    A budget of ``share`` of all words is allocated to sources by their ``weights``. Each source is
    capped at ``max_copies`` times its size, and the excess is redistributed by weight. The result
    has one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies``, ``taken`` (words sampled) and ``unit``, the hash that seeds the
    row's random draws. A source's sampled word count differs from its target by less than the size
    of its largest document.

    Null is treated as a separate source, and sources without a positive weight get target 0. Texts
    that are null or have no words have size 0 and are not sampled. Rows with the same id, source
    and text form a single sampling unit and get the same number of copies. The result depends only
    on those three columns and the arguments, not on row order or partitioning. Empty input returns
    an empty DataFrame.
    """
    doc_sizes_df = materialize(
        docs.select(
            "doc_id",
            _source_key().alias("origin"),
            _sampling_unit_id(seed).alias("unit"),
            ifnull(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    targets_df = _compute_source_targets(doc_sizes_df, weights, share, max_copies)
    doc_rates_df = lookup_join(doc_sizes_df, targets_df, ["origin"])
    units_df = (
        doc_rates_df.filter("size > 0 AND rate > floor(rate)")
        .groupBy("origin", "unit", "documents", "source_size", "rate")
        .agg(F.sum("size").cast("double").alias("size"))
        .selectExpr(
            *("origin", "documents", "unit", "size", "rate - floor(rate) AS chance"),
            "size * documents > source_size AS is_long",
        )
    )
    max_source_docs = targets_df.agg(F.max("documents")).first()[0] or 0
    rounded_up_df = _round_longest_first(materialize(units_df), max_source_docs, fan_in)
    return (
        skew_join(
            doc_rates_df,
            rounded_up_df.withColumn("extra", lit(1)),
            ["origin", "unit"],
            "left",
        )
        .withColumn(
            "copies", expr("int(if(size > 0, floor(rate) + ifnull(extra, 0), 0))")
        )
        .selectExpr(
            *("doc_id", "origin.source", "size", "source_size", "target", "copies"),
            *("copies * size AS taken", "unit"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mixture`, keeping all columns."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    plan_df = (
        plan_mixture(docs, weights, share, max_copies, seed)
        .filter("copies > 0")
        .select(
            struct("source", "unit").alias(key_col), col("copies").alias(copies_col)
        )
        .distinct()
    )
    keyed_df = docs.withColumn(
        key_col, struct("source", _sampling_unit_id(seed).alias("unit"))
    )
    return (
        skew_join(keyed_df, plan_df, [key_col])
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source")


def _sampling_unit_id(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target and sampling ``rate`` (expected copies per document).

    Uses water-filling: the words per unit of weight increase until no further source reaches its
    cap. Each iteration collects only a few aggregates, so the sources stay distributed.
    """
    weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources_df = materialize(
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = max_copies * col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * col("weight") >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(words_per_weight * col("weight"), cap.cast("double"))
    rate = ifnull(try_divide(target, "source_size"), lit(0.0))
    return sources_df.withColumns({"target": target, "rate": rate}).drop("weight")


def _round_longest_first(
    units_df: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Return the ``origin`` and ``unit`` of the sampling units that get an extra copy.

    A very long document tends to remain the residual when paired with short ones, so it would be
    rounded last and determine the source's entire error. Longer-than-average units are therefore
    rounded first, and the remaining probabilities are adjusted to offset that error where possible.
    """
    long_selected_df, errors_df = _apply_dependent_rounding(
        units_df.filter("is_long"), max_source_docs, fan_in
    )
    short_units_df = units_df.filter("NOT is_long")
    adjustments_df = (
        short_units_df.groupBy("origin")
        .agg(F.sum("size").alias("words"))
        .join(errors_df, "origin")
        .selectExpr("origin", "error / words AS shift")
    )
    adjusted_df = lookup_join(
        short_units_df, adjustments_df, ["origin"], "left"
    ).withColumn("chance", expr("least(1, greatest(0, chance - ifnull(shift, 0)))"))
    short_selected_df, _ = _apply_dependent_rounding(
        adjusted_df, max_source_docs, fan_in
    )
    return long_selected_df.union(short_selected_df)


def _apply_dependent_rounding(
    units_df: DataFrame, max_source_docs: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rounded-up units and each source's ``error`` (selected minus expected words).

    Each level of the tree reduction hashes a source's candidates into groups of about ``fan_in``,
    and each group passes one residual to the next level. This spreads large sources across tasks
    and shrinks the data at every level.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    candidates_df = units_df.selectExpr(
        "origin",
        "documents AS entrants",
        "struct(unit, size, size * chance AS mass) AS entrant",
    )
    selected_dfs = []
    while max_source_docs > 1:
        level = lit(len(selected_dfs))
        num_groups = ceil(col("entrants") / fan_in)
        outcomes_df = materialize(
            candidates_df.groupBy(
                "origin",
                num_groups.alias("entrants"),
                pmod(xxhash64(level, "entrant.unit"), num_groups).alias("group"),
            )
            .agg(sort_array(collect_list("entrant")).alias("field"))
            .select(
                "origin",
                "entrants",
                _pivotal_sample_group(col("field")).alias("outcome"),
            )
        )
        selected_dfs.append(
            outcomes_df.select("origin", explode("outcome.winners").alias("unit"))
        )
        candidates_df = outcomes_df.select(
            "origin", "entrants", col("outcome.holder").alias("entrant")
        )
        max_source_docs = -(-max_source_docs // fan_in)
    # Each source's final residual cannot be paired, so round it with an independent draw.
    residuals_df = candidates_df.select("origin", "entrant.*")
    is_selected = _deterministic_uniform(col("unit")) * col("size") < col("mass")
    selected_dfs.append(residuals_df.filter(is_selected).select("origin", "unit"))
    error = when(is_selected, col("size")).otherwise(0) - col("mass")
    return reduce(DataFrame.union, selected_dfs), residuals_df.select(
        "origin", error.alias("error")
    )


def _pivotal_sample_group(candidates: Column) -> Column:
    """Reduce ``candidates`` to one residual (``holder``) and the selected units (``winners``)."""
    initial_state = struct(
        candidates[0].alias("holder"), array().cast("array<long>").alias("winners")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Apply one pivotal sampling step to the current residual and the next candidate.

    A unit's ``mass`` is its ``size`` times its probability of an extra copy. One of the two units
    receives their combined mass, up to its size, and is chosen at random so that both expectations
    are preserved. If its mass reaches its size, it is selected and the other becomes the residual.
    Otherwise it becomes the residual and the other is dropped.
    """
    residual = state["holder"]
    total_mass = residual["mass"] + challenger["mass"]
    gain = least(residual["size"] - residual["mass"], challenger["mass"])
    loss = least(challenger["size"] - challenger["mass"], residual["mass"])

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        selected_state = struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("holder"),
            concat(state["winners"], array(receiver["unit"])).alias("winners"),
        )
        pending_state = state.withField(
            "holder", receiver.withField("mass", total_mass)
        )
        return when(total_mass >= receiver["size"], selected_state).otherwise(
            pending_state
        )

    residual_receives = (
        _deterministic_uniform(residual["unit"], challenger["unit"]) * (gain + loss)
        < loss
    )
    return when(residual_receives, transfer_mass(residual, challenger)).otherwise(
        transfer_mass(challenger, residual)
    )


def _deterministic_uniform(*unit_ids: Column) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries.

    Two units are paired at most once, so no draw is reused.
    """
    return shiftrightunsigned(xxhash64(lit("draw"), *unit_ids), 11) / float(1 << 53)
