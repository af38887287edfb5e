"""Build a trie of conversation prefixes to measure what a shared prefix cache would save.

Building a trie level by level takes one round of Spark jobs per turn. With van Emde Boas
recursion, the number of rounds is logarithmic in the length of the longest conversation:

1. Split every sequence at half the trie height and hash the prefix that ends at the split point.
2. The upper halves form the upper trie, and the lower halves form a forest rooted at the hashed
   prefixes. Both have half the height, and a single recursive call builds them together.
3. Merge: add each lower tree's totals to the ancestors of its root.

A sequence is represented only by a row holding its start position. Its content is identified by
the hashes of its halves, quarters and so on, so no conversation has to fit in a single task.
Hashes are SHA-256 truncated to 128 bits, and no text is shuffled.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, expressions
from rxloom.llm.corpus import lean, stored
from rxloom.operators.joins import lookup_join
from rxloom.operators.sequences import (
    Windows,
    count_all,
    count_before,
    apply_ordered_windows,
)
from rxloom.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, one per row, and each conversation's terminal ``node`` in ``ends``."""

    nodes: DataFrame
    ends: DataFrame


@lean
def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``node`` is the hash of a prefix of ``depth`` turns, shared by ``n_convs`` conversations.
    ``conv_id`` is the smallest ID among them, and ``n_ends`` counts those that end at the node.
    ``n_words`` counts the whitespace-separated words in the last turn. Each node also has
    ``parent`` and ``parent_conv_id`` (null at the root) and ``n_children``. Two totals cover the
    node and its descendants: ``n_leaves``, and ``saved_tokens``, the number of words saved by
    processing each node once instead of once per conversation.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root.
    Turns are sorted by turn number (nulls first) and compared by role and text, with nulls treated
    as empty. Ties are broken by a hash of both, so identical conversations sort identically.
    Duplicate rows count as separate turns. Texts and conversations may have any length. Rows with
    a null ``conv_id`` are dropped and extra columns are ignored. If there are no conversations,
    the trie is empty and has no root.
    """
    rows = _build_nodes_and_terminals(turns, conversations)
    terminals = rows.filter("is_end").select("conv_id", "node", "depth")
    return PrefixTrie(rows.filter("NOT is_end").drop("is_end"), terminals)


def count_shared_turns(trie: PrefixTrie) -> DataFrame:
    """Count the leading turns each conversation shares with those that have a smaller ``conv_id``.

    The first ``n_shared`` of its ``n_turns`` turns are also a prefix of such a conversation.
    ``shared_with`` is the smallest ID with that whole prefix, or null if no turns are shared.
    ``own_words`` counts the words in the remaining turns. Masking the shared turns out of the loss
    trains on every node exactly once. ``is_contained`` is true if the conversation is a prefix of
    a longer one or a duplicate of one with a smaller ID. Dropping those conversations instead
    preserves every node.
    """
    # The minimum conv_id never decreases along a path, so the nodes labeled with a conversation's
    # ID form a suffix of its path.
    owned = trie.nodes.filter("depth > 0").groupBy("conv_id")
    owned = owned.agg(
        *expressions(
            "count(*) AS n_own",
            "sum(n_words) AS words",
            "min_by(parent_conv_id, depth) AS fork",
        )
    )
    end_nodes = trie.nodes.filter("n_ends > 0").selectExpr(
        "node", "conv_id AS smallest", "n_children"
    )
    terminals = lookup_join(trie.ends, end_nodes, "node").join(
        owned.hint("shuffle_hash"), "conv_id", "left"
    )
    return terminals.withColumn(
        "n_shared", F.col("depth") - F.zeroifnull("n_own")
    ).selectExpr(
        "conv_id",
        "depth AS n_turns",
        "n_shared",
        "if(n_shared > 0, coalesce(fork, smallest), NULL) AS shared_with",
        "zeroifnull(words) AS own_words",
        "n_children > 0 OR conv_id <> smallest AS is_contained",
    )


class _Forest(NamedTuple):
    """Per-conversation prefixes, deduplicated nodes, and partial sums of each node's totals."""

    prefixes: DataFrame
    nodes: DataFrame
    terms: DataFrame


@stored
def _build_nodes_and_terminals(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    numbered_turns = materialize(_number_turns(turns))
    lengths = numbered_turns.filter("depth = 0").select("conv_id", "length")
    if conversations is not None:
        default_lengths = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS length"
        )
        lengths = lengths.union(default_lengths.filter("conv_id IS NOT NULL"))
        lengths = lengths.groupBy("conv_id").agg(F.max("length").alias("length"))
    root_columns = {
        "depth": F.expr("0L"),
        "node": _name(F.lit(b"")),
        "n_words": F.expr("0L"),
    }
    roots = materialize(lengths.withColumns(root_columns))

    height = 2 ** (roots.agg(F.max("length")).first()[0] or 0).bit_length()
    trie = _build_forest(
        roots, height, materialize(_label_dyadic_ranges(numbered_turns, height))
    )
    terminals = trie.prefixes.filter("depth = length").selectExpr(
        "conv_id", "node", "depth"
    )
    nodes = _link_nodes(trie).withColumn("is_end", F.lit(False))
    return nodes.unionByName(
        terminals.withColumn("is_end", F.lit(True)), allowMissingColumns=True
    )


def _build_forest(roots: DataFrame, height: int, halves: DataFrame) -> _Forest:
    """Build trees of ``height`` levels from ``roots``, with totals computed within each tree."""
    if height == 1:
        nodes = materialize(_build_single_node_trees(roots))
        return _Forest(
            roots, nodes, nodes.select("node", "depth", "conv_id", *_TOTAL_COLUMNS)
        )
    half = height // 2
    forest = _build_forest(
        roots.unionByName(materialize(_cuts(roots, half, halves))), half, halves
    )
    return forest._replace(
        terms=forest.terms.unionByName(
            materialize(_propagate_subtree_totals(forest, half))
        )
    )


def _cuts(roots: DataFrame, half: int, halves: DataFrame) -> DataFrame:
    """Return the prefixes ``half`` turns below the roots, hashed from the root and those turns."""
    eligible_roots = roots.filter(F.col("depth") + half <= F.col("length")).drop(
        "n_words"
    )
    range_hashes = halves.filter(F.col("size") == half).hint("shuffle_hash")
    return eligible_roots.join(range_hashes, ["conv_id", "depth"]).select(
        "conv_id",
        "length",
        (F.col("depth") + half).alias("depth"),
        _name("node", "content").alias("node"),
        "n_words",
    )


def _build_single_node_trees(prefixes: DataFrame) -> DataFrame:
    """Build one-level trees. Any number of duplicate prefixes is combined before the shuffle."""
    return prefixes.groupBy("node", "depth", "n_words").agg(
        *expressions(
            "min(conv_id) AS conv_id",
            "count(*) AS n_convs",
            "count_if(depth = length) AS n_ends",
            "bigint(max(length) = depth) AS n_leaves",
            "(count(*) - 1) * n_words AS saved_tokens",
        )
    )


def _propagate_subtree_totals(forest: _Forest, half: int) -> DataFrame:
    """Roll up lower-tree totals to the upper nodes, following one conversation's path per tree."""
    level = F.col("depth") % (2 * half)
    subtree_totals = _sum_node_totals(forest.terms.filter(level == half))
    subtree_totals = subtree_totals.select(
        "conv_id", F.col("depth").alias("cut"), *_TOTAL_COLUMNS
    )
    upper_prefixes = forest.prefixes.filter(level < half).withColumn(
        "cut", F.col("depth") - level + half
    )
    ancestors = upper_prefixes.filter("cut <= length")
    return _sum_node_totals(
        lookup_join(
            ancestors, subtree_totals.hint("shuffle_hash"), ["conv_id", "cut"], "inner"
        )
    )


def _sum_node_totals(terms: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return terms.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sum_exprs
    )


def _link_nodes(trie: _Forest) -> DataFrame:
    """Add each node's parent, child count and subtree totals."""
    parents = trie.prefixes.selectExpr(
        "conv_id", "depth + 1 AS depth", "node AS parent"
    )
    nodes = trie.nodes.drop(*_TOTAL_COLUMNS).join(
        parents.hint("shuffle_hash"), ["conv_id", "depth"], "left"
    )
    nodes = materialize(nodes)
    child_markers = nodes.filter("depth > 0").selectExpr("parent AS node", "1 AS child")
    terms = trie.terms.unionByName(child_markers, allowMissingColumns=True).groupBy(
        "node"
    )
    totals = terms.agg(
        F.count("child").alias("n_children"),
        *(F.sum(n).alias(n) for n in _TOTAL_COLUMNS),
    )
    # A parent with a single conversation has its child's conv_id, so only look up shared parents.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    nodes_with_totals = nodes.join(totals.hint("shuffle_hash"), "node")
    return lookup_join(nodes_with_totals, shared_parents, "parent").selectExpr(
        "node",
        "parent",
        "conv_id",
        "depth",
        "if(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
        "n_convs",
        "n_ends",
        "n_words",
        "n_children",
        *_TOTAL_COLUMNS,
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``content`` hash, starting ``depth`` and conversation ``length``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        _name(_name(role.cast("binary")), text.cast("binary")).alias("content"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        # Break ties by source partition so even a large group of duplicate rows can be split.
        F.spark_partition_id().alias("origin"),
    )

    def add_positions(df: DataFrame, windows: Windows) -> DataFrame:
        return windows(df, depth=count_before(), length=count_all())

    numbered_turns = apply_ordered_windows(
        materialize(hashed_turns),
        ["conv_id"],
        ["turn", "content", "origin"],
        add_positions,
    )
    return numbered_turns.drop("turn", "origin")


def _label_dyadic_ranges(turns: DataFrame, height: int) -> DataFrame:
    """Hash every range of 1, 2, 4, ... turns that starts at a multiple of its size."""
    ranges = turns.selectExpr("conv_id", "depth", "1L AS size", "content", "n_words")
    ranges_by_size = [ranges]
    while 2 ** len(ranges_by_size) < height:
        parent_keys = expressions(
            "depth - depth % (2 * size) AS depth", "2 * size AS size"
        )
        siblings = ranges.withColumn("place", F.col("depth")).groupBy(
            "conv_id", *parent_keys
        )
        merged = siblings.agg(
            _name(F.min_by("content", "place"), F.max_by("content", "place")).alias(
                "content"
            ),
            F.max_by("n_words", "place").alias("n_words"),
            F.count("*").alias("parts"),
        )
        ranges = merged.filter("parts = 2").drop("parts")
        ranges_by_size.append(ranges)
    return reduce(DataFrame.union, ranges_by_size)


def _name(*columns: ColumnOrName) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*columns), 256)), 1, 16)
