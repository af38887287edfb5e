"""Shared helpers for corpus operators: reading documents and cleaning up intermediate data.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and long text is never truncated;
* rows with a null id are dropped, since results could not reference them;
* rows are deduplicated by id, keeping the text that sorts highest;
* other columns are ignored, regardless of their names;
* an empty input produces an empty result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.llm.arrays import split_batches
from rxloom.session import using_settings
from rxloom.sources.scratch import keeping_only_result

P = ParamSpec("P")
T = TypeVar("T")

LOW_FOOTPRINT_SPARK_CONF = {
    # By default, shuffle files for the whole corpus stay on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def lean(
    step: Callable[Concatenate[DataFrame, P], T],
) -> Callable[Concatenate[DataFrame, P], T]:
    """Decorate a function to use small batches and clean up shuffle files after each Spark job."""

    @wraps(step)
    def wrapper(rows: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> T:
        with using_settings(rows.sparkSession, LOW_FOOTPRINT_SPARK_CONF):
            return step(rows, *args, **kwargs)

    return wrapper


def stored(
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate an operator to run eagerly and keep only its result in the shared work directory."""
    return lean(keeping_only_result(operator))


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Deduplicate on the first column (the id), keeping the row whose other columns sort highest.

    Null ids are dropped. The ids are checked first, so full rows are only shuffled if there are
    duplicates.
    """
    id_col, *value_cols = rows.columns
    rows = rows.filter(F.col(id_col).isNotNull())
    if rows.groupBy(id_col).count().filter("count > 1").isEmpty():
        return rows
    return (
        rows.groupBy(id_col)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(id_col, "row.*")
    )


def select_texts_with_id(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and ``extra_cols``, dropping null ids."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols).filter(
        "doc_id IS NOT NULL"
    )


def select_deduplicated_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply :func:`select_texts_with_id` and deduplicate by ``doc_id``."""
    return deduplicate_by_id(select_texts_with_id(docs, *extra_cols))


def sample_by_id(
    texts: DataFrame, candidates: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Filter ``texts`` to a deterministic sample of at most ``limit`` ids from ``candidates``.

    Used for fitting models. The sampled ids are bounded by ``limit``, so they can be broadcast.
    """
    ids = (
        candidates.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
    )
    return texts.join(F.broadcast(ids.limit(limit)), "doc_id", "left_semi")


def count_codes(
    texts: DataFrame, encode: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count the occurrences of each code in ``[0, size)`` across all texts.

    ``encode`` returns the codes for a chunk of texts. Counts are pre-aggregated per partition, so
    frequent codes do not cause skew.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in split_batches(batches):
            counts += np.bincount(encode(chunk["text"]), minlength=size)
        yield pa.record_batch(
            {"code": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "code long, count long"
    )
    observed_codes, counts = (
        partial_counts.groupBy("code").sum("count").toArrow().columns
    )
    totals = np.zeros(size, np.int64)
    totals[observed_codes.to_numpy()] = counts.to_numpy()
    return totals


def uniform_draw(seed: int) -> Column:
    """Return a uniform pseudorandom value in ``(0, 1)``, determined by ``doc_id`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / 2**52


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")
    )
    groups = spans.withColumn("opening", group_start).withColumn(
        "start", F.max("opening").over(window)
    )
    return groups.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"))
