"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is the prompt, which is rendered once. The remaining
turns on each side are that side's completion, with a loss mask that marks the characters a model
should be scored on. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.operators import sequences
from rxloom.operators.sequences import Windows

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing``.

    Defaults to ChatML. The loss mask covers the text and closing of turns whose role is in
    ``scored_roles``. Null roles are replaced with ``unknown_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    scored_roles: Sequence[str] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self) -> Column:
        """Render a turn from the ``role`` and ``text`` columns."""
        opening, after_role, closing = map(
            F.lit, (self.opening, self.after_role, self.closing)
        )
        return F.concat(opening, "role", after_role, "text", closing)

    def mask(self, offset: Column) -> Column:
        """Return the loss mask spans (zero or one) for the turn rendered at ``offset``."""
        start = offset + F.length("role") + len(self.opening + self.after_role)
        stop = start + F.length("text") + len(self.closing)
        spans = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.when(F.col("role").isin(*self.scored_roles), spans).otherwise(
            F.array()
        )


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id`` from two tables of ``turn``, ``role``, ``text``.

    Each row contains ``conv_id``, ``prompt`` and ``prompt_turns``, plus each side's completion
    (e.g. ``chosen``), turn count (``chosen_turns``) and loss mask (``chosen_mask``). A mask is an
    array of character spans from ``start`` to ``stop`` (exclusive). A pair provides no training
    signal unless both masks are non-empty.

    Each pair becomes a single row regardless of length. For pairs too large for one row, use
    :func:`format_preference_turns`, which also documents how edge cases are handled.
    """
    turn = F.struct("place", "text", "mask")
    pairs = format_preference_turns(chosen, rejected, template).groupBy("conv_id")
    segments = {
        name: F.when(F.col("segment") == name, turn) for name in ("prompt", *SIDES)
    }
    pairs = pairs.agg(
        *(F.sort_array(F.collect_list(c)).alias(n) for n, c in segments.items())
    )
    select_exprs = []
    for name in segments:
        select_exprs += [
            f"array_join({name}.text, '') AS {name}",
            f"size({name}) AS {name}_turns",
        ]
        if name in SIDES:
            select_exprs.append(f"flatten({name}.mask) AS {name}_mask")
    return pairs.selectExpr("conv_id", *select_exprs)


def format_preference_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format preference pairs as one row per turn, so no task has to hold a whole conversation.

    Each row contains ``conv_id``, ``segment`` (prompt, chosen or rejected), the turn's zero-based
    position (``place``), its rendered ``text``, that text's ``offset`` within the segment, and its
    loss mask span.

    Turns are sorted by turn number (nulls first), role and text, and compared by role and text
    only. Rows are deduplicated, null text is treated as empty, and long text is not truncated. If
    one side is missing, the prompt is empty; if both sides are identical, the completions are
    empty. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and empty inputs
    produce no rows.
    """
    turns = _turns(chosen, "chosen", template).union(
        _turns(rejected, "rejected", template)
    )
    order_by = ["turn", "role", "text", "origin"]
    positioned = sequences.apply_ordered_windows(
        turns, ["conv_id"], order_by, partial(_with_turn_positions, template)
    )
    mask = F.when(F.col("has_forked"), template.mask(F.col("offset"))).otherwise(
        F.array()
    )
    return positioned.filter("has_forked OR side = 'chosen'").select(
        "conv_id",
        F.expr("if(has_forked, side, 'prompt') AS segment"),
        "place",
        template.render().alias("text"),
        "offset",
        mask.alias("mask"),
    )


def _turns(conversations: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.lit(side).alias("side"),
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        # Break ties by source partition so even a large group of duplicate rows can be split.
        F.spark_partition_id().alias("origin"),
    )


def _with_turn_positions(
    template: ChatTemplate, turns: DataFrame, windows: Windows
) -> DataFrame:
    """Deduplicate turns and add the ``place``, ``has_forked`` and ``offset`` columns."""
    dedup_columns = ("turn", "role", "text")
    turns = windows(turns, "side", before=sequences.lag_struct(*dedup_columns))
    turns = turns.filter(~F.struct(*dedup_columns).eqNullSafe(F.col("before")))
    turns = windows(turns, "side", place=sequences.count_before())
    turns = windows(turns, "place", "role", "text", sides=sequences.count_all())
    mismatch_flag = F.expr("int(sides = 1)")
    turns = windows(turns, "side", differences=sequences.sum_before(mismatch_flag))
    turns = turns.withColumn("has_forked", F.col("differences") + mismatch_flag > 0)
    offset = sequences.sum_before(F.length(template.render()))
    return windows(turns, "side", "has_forked", offset=offset)
