"""Skew-resistant joins and ordered windows that stay parallel in the presence of hot keys.

Web data is heavily skewed: one portal gets most views, one library appears on most sites, and one
link appears in most messages of a campaign.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from threatflow.functions.arrays import with_pushdown_barrier
from threatflow.session import materialize, get_task_count

BROADCAST_BYTES = 64 * 1024 * 1024
_ENTRIES_PER_SLICE = 1_000
# Bloom filter sizing: keys per 64-bit word, and a cap that keeps the filter broadcastable.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = BROADCAST_BYTES // 32


def lookup_join(
    events: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    combine: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Join events to a lookup table that is usually much smaller, with an inner or any left join.

    The lookup is materialized eagerly and broadcast if it fits in ``broadcast_bytes``, so the events
    are not shuffled. Otherwise ``combine`` can pre-aggregate them before a :func:`skew_join`.
    """
    lookup = materialize(lookup)
    if lookup.agg(_total_bytes()).first()[0] <= broadcast_bytes:
        return events.join(broadcast(lookup), list(on), how)
    return skew_join(combine(events), lookup, on, how)


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match one of a batch's non-null ``keys``.

    A range filter on the first key column is pushed down to the scan for file skipping. As in
    :func:`lookup_join`, a small key set is broadcast, so the table is not shuffled. For a large key
    set, only the rows that pass :func:`bloom_filter_by_keys` are shuffled.
    """
    keys, first_column = materialize(keys.distinct()), keys.columns[0]
    stats = keys.agg(
        _total_bytes(), count("*"), F.min(first_column), F.max(first_column)
    ).toArrow()
    size_bytes, key_count, min_key, max_key = (
        column[0].as_py() for column in stats.columns
    )
    in_range = stored.filter(col(first_column).between(lit(min_key), lit(max_key)))
    if size_bytes <= BROADCAST_BYTES:
        return in_range.join(broadcast(keys), keys.columns, "left_semi").select(
            *stored.columns
        )
    candidates = bloom_filter_by_keys(
        in_range, keys, min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    )
    return skew_join(candidates, keys, keys.columns, "left_semi").select(
        *stored.columns
    )


def bloom_filter_by_keys(stored: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Return the rows matching ``keys``, plus some false positives, without shuffling ``stored``.

    Uses a blocked Bloom filter of ``words`` 64-bit words, where each key sets four bits in one word.
    Only the words are broadcast, regardless of the number of keys. Too few words increase the false
    positive rate but never cause false negatives.
    """
    word_index = pmod(xxhash64(*keys.columns), words)
    bit_hash = xxhash64(lit(1), *keys.columns)
    mask = expr("0L")
    for shift in range(0, 24, 6):
        bit_index = pmod(shiftright(bit_hash, shift), 64).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", expr("1L"), bit_index))
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return stored.join(broadcast(bloom_filter), might_contain, "left_semi")


def _total_bytes() -> Column:
    return expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def skew_join(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join two large tables so that Spark can split the hot keys of ``many``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream reuses the join's partitioning. An aggregation on the same key,
    before or after the join, silently disables this. Adding a redundant hash to the join key gives
    the join its own partitioning. Unlike salting, only the hot partitions of ``one`` are reread.
    """
    hash_column = "key_hash"
    while hash_column in map(str.lower, many.columns + one.columns):
        hash_column += "_"
    return (
        many.withColumn(hash_column, xxhash64(*on))
        .join(one.withColumn(hash_column, xxhash64(*on)), [hash_column, *on], how)
        .drop(hash_column)
    )


@contextmanager
def repeated_join(
    many: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner join against stored rows ``many``, shuffled and sorted only once.

    Keys with more than one task's share of the rows are salted. There are fewer such hot keys than
    tasks, so they are broadcast. Results must be materialized before the context exits.
    """
    num_partitions = get_task_count(many.sparkSession)
    salt_count = ceil(count("*") / (many.count() // num_partitions + 1)).alias("pieces")
    hot_keys = broadcast(
        materialize(many.groupBy(key).agg(salt_count).filter("pieces > 1"))
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = rows.join(hot_keys, key, "left").fillna({"pieces": 1})
        return with_salt_count.withColumn("piece", salt).drop("pieces")

    salted = (
        add_salt(many, pmod(xxhash64(*many.columns), "pieces"))
        .repartition(num_partitions, key, "piece")
        .sortWithinPartitions(key, "piece")
        .persist()
    )

    def join(one: DataFrame) -> DataFrame:
        replicated = add_salt(one, expr("explode(sequence(0L, pieces - 1))"))
        return salted.join(replicated.hint("merge"), [key, "piece"]).drop("piece")

    try:
        # AQE only knows the partitioning of a cached DataFrame once it has been materialized.
        salted.count()
        yield join
    finally:
        salted.unpersist()


def explode_chunks(rows: DataFrame, column: str, entries: Column) -> DataFrame:
    """Return one row per chunk of ``entries``, in ``column``. Rows with no entries are dropped."""
    other_columns = [name for name in rows.columns if name != column]
    chunk_starts = sequence(lit(1), F.size(column), lit(_ENTRIES_PER_SLICE))
    return (
        rows.select(*other_columns, with_pushdown_barrier(**{column: entries}))
        .filter(F.size(column) > 0)
        .withColumn("slice_start", explode(chunk_starts))
        .withColumn(column, F.slice(column, col("slice_start"), _ENTRIES_PER_SLICE))
    )


def explode_balanced(
    rows: DataFrame, column: str, entries: Column, name: str
) -> DataFrame:
    """Explode ``entries`` into ``name`` and drop ``column``, spreading long arrays across tasks."""
    chunks = explode_chunks(rows, column, entries).drop("slice_start").hint("rebalance")
    return chunks.withColumn(name, explode(column)).drop(column)


def split_like(rows: DataFrame, sample: DataFrame, key: str, tasks: int) -> DataFrame:
    """Range-partition ``rows`` on a numeric ``key``, using quantiles of ``sample`` as boundaries.

    Unlike ``repartitionByRange``, this evaluates ``rows`` only once.
    """
    probabilities = [i / tasks for i in range(1, tasks)]
    boundaries = sorted(
        set(sample.approxQuantile(key, probabilities, 0.05 / tasks))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol=key, outputCol="range_id"
    )
    partitioned = bucketizer.transform(rows).repartitionById(
        len(boundaries) + 1, col("range_id").cast("int")
    )
    return partitioned.drop("range_id")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a gapless global row number without moving all rows to a single partition."""
    partitioned = materialize(
        _range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumn(name, monotonically_increasing_id())
    )
    # Collects one row per shuffle partition. IDs are consecutive within a partition.
    partition_stats = sorted(
        partitioned.groupBy("range_id").agg(F.min(name), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        range_id: start - min_id
        for (range_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.withColumn(
        name, expr(f"{name} + array({offsets_sql})[range_id]")
    ).drop("range_id")


def with_row_number_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add ``row_number()`` per non-null key, spreading hot keys across partitions."""
    partitioned = materialize(_range_partition(rows, [*keys, *order]))
    preceding_ranges = _cross_range_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partitioned = _with_range_carryover(
        partitioned, keys, count("*"), F.sum("summary").over(preceding_ranges)
    )
    local_rank = row_number().over(
        Window.partitionBy("range_id", *keys).orderBy(*order)
    )
    return partitioned.withColumn(name, local_rank + coalesce("carry", lit(0))).drop(
        "range_id", "carry"
    )


def with_lag_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add ``lag()`` per non-null key as struct ``previous``, spreading hot keys across partitions.

    The struct contains the ``order`` and ``values`` columns, and is null for a key's first row.
    """
    state = struct(*order, *values)
    partitioned = materialize(_range_partition(rows, [*keys, *order]))
    partitioned = _with_range_carryover(
        partitioned, keys, F.max(state), lag("summary").over(_cross_range_window(keys))
    )
    previous = lag(state).over(Window.partitionBy("range_id", *keys).orderBy(*order))
    return partitioned.withColumn("previous", coalesce(previous, "carry")).drop(
        "range_id", "carry"
    )


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the partition ID as ``range_id``.

    The boundaries are sampled, so the result must be materialized before it is reused.
    """
    return rows.repartitionByRange(*order).withColumn("range_id", spark_partition_id())


def _cross_range_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("range_id")


def _with_range_carryover(
    partitioned: DataFrame, keys: Sequence[str], summary: Column, carry: Column
) -> DataFrame:
    """Add a ``carry`` column with each key's state from the preceding range partitions.

    At most one key spans each boundary, so the broadcast has fewer rows than there are partitions.
    """
    summaries = partitioned.groupBy("range_id", *keys).agg(summary.alias("summary"))
    carryovers = summaries.select("range_id", *keys, carry.alias("carry")).filter(
        "carry IS NOT NULL"
    )
    return partitioned.join(broadcast(carryovers), ["range_id", *keys], "left")
