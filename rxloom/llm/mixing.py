"""Mix sources according to target weights, favoring each source's higher-quality documents.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remainder is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each
document gets an exponential random key divided by its quality, and documents are selected in
ascending key order until their cumulative word count reaches the target.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.corpus import (
    deduplicate_by_id,
    stored,
    select_deduplicated_texts,
    uniform_draw,
)
from rxloom.llm.words import ALPHANUMERIC, NON_WHITESPACE, find_word_spans
from rxloom.operators.joins import lookup_join
from rxloom.operators.ordering import with_row_number, with_running_total
from rxloom.sources.scratch import materialize


@stored
def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source``, ``size`` in words and a heuristic ``quality``.

    Words are split on whitespace. Quality is the fraction of their bytes that are alphanumeric, or
    0 if there are no words. See :mod:`rxloom.llm.corpus` for how invalid and duplicate rows are
    handled.
    """

    def measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            data, bounds = arrays.flatten_bytes(chunk["text"])
            word_counts, n_word_bytes = _count_words_and_bytes(
                data, bounds, NON_WHITESPACE
            )
            _, n_alnum_bytes = _count_words_and_bytes(data, bounds, ALPHANUMERIC)
            metrics = chunk.drop_columns("text").append_column(
                "size", pa.array(word_counts)
            )
            yield metrics.append_column(
                "quality", pa.array(n_alnum_bytes / n_word_bytes.clip(1))
            )

    texts = select_deduplicated_texts(docs, "source").withColumn(
        "source", F.col("source").cast("string")
    )
    return texts.mapInArrow(
        measure_batches, "doc_id long, source string, size long, quality double"
    )


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    ranked_sources = with_row_number(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


@stored
def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count for a mix of ``budget_share`` times the corpus size.

    ``sizes`` has the schema of :func:`measure_documents` but may use any size and quality metric.
    ``weights`` has a ``weight`` per ``source``. The budget is allocated by weight, with each source
    capped at ``max_epochs`` times its size; the excess is redistributed to the other sources.

    Each row has the ``doc_id``, ``source`` and ``size``, the ``source_size``, the source's
    ``target`` and the document's ``repeats``. A source deviates from its target by at most half a
    document. The plan is deterministic for the same IDs and seed.

    A null source is treated like any other. Sources without a positive weight get no budget, and
    multiple weights for a source are summed. Documents without a positive size are never selected,
    and those without a positive quality are sampled last. Ties are broken by ``doc_id``. See
    :mod:`rxloom.llm.corpus` for how invalid and duplicate IDs are handled.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and a source needs one epoch at least"
        )
    docs = sizes.selectExpr("doc_id", "greatest(size, 0L) AS size", "quality", "source")
    # Wrap the source in an array to make it a null-safe join key.
    source_key = F.array("source").alias("source")
    docs = deduplicate_by_id(docs).withColumn("source", source_key)
    weights = weights.groupBy(source_key).agg(F.sum("weight").alias("weight"))

    sampling_key = F.when(
        F.col("quality") > 0, -F.log(uniform_draw(seed)) / F.col("quality")
    )
    sort_keys = ["source", sampling_key.asc_nulls_last(), "doc_id"]
    ranked_docs = with_running_total(
        docs, sort_keys, "size", before="at", overall="all"
    )
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(sources.join(weights, "source", "left"))
    targets = sources.withColumn(
        "target", _compute_source_targets(sources, budget_share, max_epochs)
    )
    targets = with_running_total(
        targets, ["source"], "source_size", before="origin", overall="all"
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("at") - F.col("origin") + F.col("size") / 2 < remainder
    repeats = F.when(F.col("size") > 0, full_epochs + is_sampled.cast("int")).otherwise(
        0
    )
    return lookup_join(ranked_docs, targets.drop("all"), "source", "inner").select(
        "doc_id",
        F.col("source")[0].alias("source"),
        "size",
        "source_size",
        "target",
        repeats.cast("int").alias("repeats"),
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Compute each source's target size by water-filling.

    The allocation per unit of weight is raised until no more sources reach their cap.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        new_rate = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if new_rate <= rate:
            return F.least(cap, weight * rate)
        rate = new_rate


def _count_words_and_bytes(
    data: bytes, bounds: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the total byte length of its words."""
    starts, lengths = find_word_spans(data, bounds, byte_classes)
    word_bounds = np.searchsorted(starts, bounds)
    return np.diff(word_bounds), np.diff(arrays.lengths_to_bounds(lengths)[word_bounds])
