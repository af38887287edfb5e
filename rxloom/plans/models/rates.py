"""Estimate event probabilities from a few categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import materialize

# The sample size at which a group's observed rate and its parent group's rate have equal weight.
PRIOR_WEIGHT = 25


@dataclass(frozen=True)
class RateModel:
    """Hierarchical model that shrinks each group's event rate towards its parent group's rate.

    Features are ordered from most to least predictive. Rare or unseen combinations back off to
    coarser groups. Fitting is a single integer aggregation, so it takes one pass at any data
    size and is deterministic.
    """

    features: Sequence[str]
    counts: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], label_col: str
    ) -> "RateModel":
        """Fit the model on rows where ``label_col`` is 1 if the event occurred and 0 otherwise."""
        counts = training_df.rollup(*features).agg(
            *expressions(
                f"{len(features)} - bit_count(grouping_id()) AS depth",
                f"sum({label_col}) AS events",
                "count(*) AS trials",
            )
        )
        return cls(tuple(features), materialize(counts))

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted event probability as column ``name``. It is never null."""
        global_counts = self.counts.filter("depth = 0").first()
        base_rate = (
            (global_counts.events + 1) / (global_counts.trials + 2)
            if global_counts
            else 0.5
        )
        rows = rows.withColumn(name, F.lit(base_rate))
        smoothed_rate = f"coalesce((events + {PRIOR_WEIGHT} * {name}) / (trials + {PRIOR_WEIGHT}), {name})"
        for depth in range(1, len(self.features) + 1):
            join_keys = self.features[:depth]
            counts = self.counts.filter(F.col("depth") == depth).select(
                *join_keys, "events", "trials"
            )
            rows = lookup_join(rows, counts, join_keys).withColumn(
                name, F.expr(smoothed_rate)
            )
            rows = rows.drop("events", "trials")
        return rows
