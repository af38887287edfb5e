"""Tune the URL model's blocking threshold with k-fold cross-validation grouped by site.

A character n-gram model memorizes host names, so holding out individual URLs would overestimate its
performance. Entire sites are held out instead: each labelled URL is scored by a model trained
without any URLs from the same site.
"""

from functools import reduce
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm.corpus import stored
from rxloom.llm.url_filter import parse_host_and_path, train_url_model
from rxloom.sources.scratch import dropping_work_tables, materialize

# Number of candidate thresholds. A power of two avoids rounding a score across a threshold.
NUM_THRESHOLDS = 128


class OperatingPoint(NamedTuple):
    """The precision and recall of blocking URLs that score at least ``threshold``."""

    threshold: float
    precision: float
    recall: float


@stored
def held_out_scores(
    labelled: DataFrame, *, folds: int = 5, site_labels: int = 2, **fitting: float
) -> DataFrame:
    """Return distinct ``host``, ``path``, ``blocked`` rows with ``fold`` and out-of-fold ``score``.

    A site is the last ``site_labels`` labels of a host and belongs to a single fold. See
    :func:`~rxloom.llm.url_filter.train_url_model` for the input schema, invalid row handling and
    ``fitting`` options. Only the training sets are capped in size; every URL is scored.
    """
    if folds < 2:
        raise ValueError(f"holding sites out takes two folds at least, not {folds}")
    label = F.col("blocked").cast("int")
    examples = (
        labelled.filter(label.isin(0, 1))
        .select(*parse_host_and_path("url"), label)
        .distinct()
    )
    site = F.substring_index("host", ".", -site_labels)
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64(site), F.lit(folds)))
    )

    def score_fold(fold: int) -> DataFrame:
        train_set = examples.filter(F.col("fold") != fold)
        train_set = train_set.selectExpr("'://' || host || path AS url", "blocked")
        score = train_url_model(train_set, **fitting).score("host", "path")
        return examples.filter(F.col("fold") == fold).withColumn("score", score)

    return reduce(DataFrame.union, map(score_fold, range(folds)))


def compute_operating_points(scores: DataFrame) -> list[OperatingPoint]:
    """Compute the precision-recall curve from ``blocked`` and ``score``, omitting zero recall."""
    score_bin = F.least(
        F.floor(F.col("score") * NUM_THRESHOLDS), F.lit(NUM_THRESHOLDS - 1)
    )
    counts = np.zeros((NUM_THRESHOLDS, 2), np.int64)
    for bin_index, blocked, count in (
        scores.groupBy(score_bin, "blocked").count().collect()
    ):
        counts[: bin_index + 1, blocked] += count
    n_positives = int(counts[0, 1])
    return [
        OperatingPoint(bin_index / NUM_THRESHOLDS, tp / (tp + fp), tp / n_positives)
        for bin_index, (fp, tp) in enumerate(counts.tolist())
        if tp
    ]


@dropping_work_tables()
def blocking_threshold(
    labelled: DataFrame, min_precision: float, **options: float
) -> float:
    """Return the threshold that maximizes recall on held-out sites, subject to ``min_precision``.

    Ties go to the highest threshold, which has the fewest false positives. If none is precise
    enough (e.g. with too few labels), returns infinity so the model blocks nothing. ``options`` are
    passed to :func:`held_out_scores`.
    """
    points = compute_operating_points(held_out_scores(labelled, **options))
    candidates = (
        (p.recall, p.threshold) for p in points if p.precision >= min_precision
    )
    return max(candidates, default=(0, inf))[1]
