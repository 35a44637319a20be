"""Build a trie of shared conversation prefixes and compute the savings from deduplicating them.

A node is a distinct prefix of turns, and its members are the conversations that start with it. It
is identified by its ``depth`` and by ``conv_id``, its smallest member. Texts are hashed map-side;
two prefixes are considered equal if their 128-bit keys match.

No task holds a whole conversation or all members of a node. The trie is partitioned into shards
whose size is about the square root of the turn count, which leaves about as many inner shard roots.

Edge cases:

- A null role or text is treated as empty. A null ``turn`` sorts first, and ties on ``turn`` are
  ordered by role and text. A duplicate row counts as an additional turn.
- Rows with a null ``conv_id`` belong to no conversation and are dropped.
- With no conversations, the trie has no nodes, not even a root.
- Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are not read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from threatflow.llm.batches import sanitize_text
from threatflow.llm.time_forward import QUEUE_ENTRIES, subtree_totals
from threatflow.operators.skew import lookup_join, with_row_number_by_key, skew_join
from threatflow.session import materialize_iteration

_KEY = ["key_high", "key_low"]
_PARENT_KEY = ["parent_high", "parent_low"]
_DIGEST = (
    "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32)) AS digest"
)
# Keys for longer conversations are computed across multiple tasks.
_TURNS_PER_BLOCK = 4096


class PrefixTrie(NamedTuple):
    """The nodes of a trie and the terminal node of each conversation.

    Attributes:
        nodes: ``conv_id`` and ``depth``; ``parent_conv_id``, null at the root; ``n_convs``, the
            member count; ``n_chars``, the length of the last text in code points; ``n_children``;
            and the subtree aggregates ``n_leaves`` and ``saved_tokens``, the sum of
            ``(n_convs - 1) * n_chars``.
        endings: each conversation as ``member``, with its last node's ``conv_id`` and ``depth``.
        digests: the ``digest`` of each ``member``'s turn at each ``depth``.
    """

    nodes: DataFrame
    endings: DataFrame
    digests: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_shard_size: int | None = None,
    queue_entries: int = QUEUE_ENTRIES,
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns``. ``turn`` may be of any orderable type.

    Args:
        conversations: additional ``conv_id`` values. Those with no turns end at the root.
        max_shard_size: maximum number of nodes per shard. Affects the plan, never the result.
        queue_entries: maximum number of pending totals that a task keeps in memory.
    """
    numbered_turns = _number_turns(turns)
    steps = materialize_iteration(_build_path_steps(numbered_turns, conversations))
    assigned_steps = materialize_iteration(
        _assign_nodes_and_shards(steps, max_shard_size or math.isqrt(steps.count()) + 2)
    )
    is_leaf = col("n_ends") == col("n_convs")
    node_metrics = array(is_leaf.cast("long"), (col("n_convs") - 1) * col("n_chars"))
    nodes = (
        assigned_steps.filter("member = node")
        .withColumn("totals", node_metrics)
        .drop("member", "remaining")
    )
    child_counts = nodes.groupBy(
        expr("depth - 1 AS depth"), expr("parent AS node")
    ).count()
    node_totals = subtree_totals(nodes, 2, queue_entries).join(
        child_counts, ["depth", "node"], "left"
    )
    return PrefixTrie(
        node_totals.selectExpr(
            "node AS conv_id",
            "depth",
            "parent AS parent_conv_id",
            "n_convs",
            "n_chars",
            "coalesce(count, 0) AS n_children",
            "totals[0] AS n_leaves",
            "totals[1] AS saved_tokens",
        ),
        assigned_steps.filter("remaining = 1").selectExpr(
            "member", "node AS conv_id", "depth"
        ),
        numbered_turns.drop("n_chars"),
    )


def nodes_with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to the ``role`` and ``text`` of its last turn, which are null at the root.

    The result stores each shared prefix once and is lossless: following parent links from a
    conversation's terminal node reconstructs it in reverse. ``turns`` must be the DataFrame that
    the trie was built from.
    """
    digests = trie.digests.withColumnRenamed("member", "conv_id")
    distinct_turns = (
        _normalize_turns(turns)
        .selectExpr("member AS conv_id", _DIGEST, "role", "text")
        .distinct()
    )
    nodes_with_digests = trie.nodes.join(digests, ["conv_id", "depth"], "left")
    joined = skew_join(
        nodes_with_digests, distinct_turns, ["conv_id", "digest"], "left"
    )
    return joined.select(*trie.nodes.columns, "role", "text")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long").alias("member"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
        xxhash64("conv_id", "turn").alias("slot"),
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``depth``, ``digest`` and ``n_chars``. Only ties carry text to sort by."""
    normalized = _normalize_turns(turns)
    tied_slots = normalized.groupBy("slot").count().filter("count > 1")
    digests = lookup_join(normalized, tied_slots, ["slot"], "left").selectExpr(
        "member",
        "turn",
        "if(count IS NULL, NULL, struct(role, text)) AS tie_break",
        _DIGEST,
        "bigint(length(text)) AS n_chars",
    )
    ranked = with_row_number_by_key(digests, ["member"], ["turn", "tie_break"], "depth")
    return materialize_iteration(
        ranked.selectExpr("member", "bigint(depth)", "digest", "n_chars")
    )


def _build_path_steps(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and node on its path, with the ``remaining`` node count.

    A prefix key is the cumulative XOR of a hash of each turn and its depth, so the blocks of a
    conversation can be aggregated independently.
    """
    members = numbered_turns.filter("depth = 1").select("member")
    if conversations is not None:
        extra_ids = conversations.selectExpr("bigint(conv_id)").filter(
            "conv_id IS NOT NULL"
        )
        members = members.union(extra_ids).distinct()
    roots = members.selectExpr("member", "0L AS depth", "0L AS n_chars")
    hashes = {name: xxhash64(lit(name), "depth", "digest") for name in _KEY}
    hashed_steps = numbered_turns.unionByName(
        roots, allowMissingColumns=True
    ).withColumns({**hashes, "block": expr(f"depth DIV {_TURNS_PER_BLOCK}")})

    multi_block_members = numbered_turns.filter(
        col("depth") == _TURNS_PER_BLOCK
    ).select("member")
    member_window = Window.partitionBy("member")
    preceding_blocks = member_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prefixes = (
        lookup_join(hashed_steps, multi_block_members, ["member"], "left_semi")
        .groupBy("member", "block")
        .agg(
            F.max("depth").alias("last"), *(bit_xor(name).alias(name) for name in _KEY)
        )
        .select(
            "member",
            "block",
            F.max("last").over(member_window).alias("last"),
            *(
                bit_xor(name).over(preceding_blocks).alias(f"earlier_{name}")
                for name in _KEY
            ),
        )
    )

    block_window = Window.partitionBy("member", "block")

    def prefix_key(name: str) -> Column:
        running_xor = bit_xor(name).over(block_window.orderBy("depth"))
        return running_xor.bitwiseXOR(coalesce(f"earlier_{name}", lit(0)))

    return lookup_join(
        hashed_steps, block_prefixes, ["member", "block"], "left"
    ).select(
        "member",
        "depth",
        "n_chars",
        (coalesce("last", F.max("depth").over(block_window)) - col("depth") + 1).alias(
            "remaining"
        ),
        *(prefix_key(name).alias(name) for name in _KEY),
        *(
            prefix_key(name).bitwiseXOR(col(name)).alias(parent_name)
            for name, parent_name in zip(_KEY, _PARENT_KEY)
        ),
    )


def _assign_nodes_and_shards(steps: DataFrame, max_shard_size: int) -> DataFrame:
    """Assign nodes and shards, keeping terminal steps and those of each node's smallest member.

    A node's weight is the total number of steps its members have remaining, and its tier is that
    weight floor-divided by the shard size. Weights decrease along a path, so the connected
    components of tier 0 are small, complete subtrees. At most one child can stay in its parent's
    nonzero tier, so the components of every other tier are short paths.
    """
    inner_nodes = materialize_iteration(
        steps.groupBy(*_KEY)
        .agg(
            expr(f"sum(remaining) DIV {max_shard_size} AS tier"),
            struct(*_node_aggregates()).alias("inner"),
        )
        .filter("tier > 0")
    )
    parents = inner_nodes.select(*_KEY, "inner.node").toDF(*_PARENT_KEY, "inner_parent")
    tiered = lookup_join(
        lookup_join(steps, inner_nodes, _KEY, "left"), parents, _PARENT_KEY, "left"
    )

    # Co-locate the members of a small subtree in one task. Inner nodes never need co-location.
    subtree_root_hash = first(xxhash64(*_KEY)).over(
        Window.partitionBy("member", "tier").orderBy("depth")
    )
    partition_key = when(col("tier").isNull(), subtree_root_hash).otherwise(
        xxhash64("member", "tier")
    )
    partitioned = (
        tiered.drop(*_PARENT_KEY)
        .withColumn("meeting", partition_key)
        .repartition("meeting")
    )
    node_window = Window.partitionBy("meeting", *_KEY)
    path_window = Window.partitionBy("meeting", "member", "tier").orderBy("depth")
    node_stats = coalesce("inner", struct(*_node_aggregates(node_window)))
    return (
        partitioned.withColumn("facts", node_stats)
        .select(
            "member",
            "depth",
            "remaining",
            "n_chars",
            "facts.*",
            coalesce("inner_parent", lag("facts.node").over(path_window)).alias(
                "parent"
            ),
            col("tier").isNotNull().alias("is_inner"),
            first("depth").over(path_window).alias("shard_depth"),
            first("facts.node").over(path_window).alias("shard_node"),
        )
        .filter("member = node OR remaining = 1")
    )


def _node_aggregates(window: Window | None = None) -> list[Column]:
    aggregates = {
        "node": F.min("member"),
        "n_convs": count("member"),
        "n_ends": count_if(col("remaining") == 1),
    }
    return [
        (agg.over(window) if window else agg).alias(name)
        for name, agg in aggregates.items()
    ]
