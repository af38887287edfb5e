"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return only the columns of
``documents``. Every stage treats null text as empty, never truncates long text, and returns an
empty output for an empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm import jobs
from rxloom.llm.corpus import deduplicate_by_id, stored
from rxloom.llm.decontamination import benchmark_overlap
from rxloom.llm.near_duplicates import near_duplicates
from rxloom.llm.toxicity import ToxicityModel
from rxloom.sources.scratch import drop_work_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text scores as toxic. Rows are scored independently, regardless of id."""
    model = jobs.fit_toxicity_model_from_labels(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return _filter_non_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster that shares 80% of its five-word shingles.

    Documents with no words are always kept. This stage and the next two drop rows with a null id
    and deduplicate by id, keeping the row that sorts highest.
    """
    docs = _deduplicate_documents(docs)
    clusters = near_duplicates(docs, shingle_words=5, percent=80)
    return _exclude_documents(docs, clusters.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    docs = _deduplicate_documents(docs)
    overlap = benchmark_overlap(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_documents(docs, overlap.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times.

    Documents with no words are dropped.
    """
    docs = _deduplicate_documents(docs)
    repeat_counts = jobs.mix_plan(docs).select("doc_id", "repeats")
    joined = docs.join(repeat_counts.hint("shuffle_hash"), "doc_id")
    repeated = joined.withColumn(
        "repeats", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))
    )
    return repeated.drop("repeats")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows with an id, including duplicates, to a token store and list its records."""
    return jobs.export_and_checksum_tokens(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and list the records in the token store.

    Each stage's output is materialized as Parquet in the shared work directory and deleted once
    the next stage finishes. The token store is written to ``output_dir``, if provided.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        docs = _run_stored_stage(docs, stage, sf_dir, **options)
        if previous_output is not None:
            drop_work_table(previous_output)
        previous_output = docs
    return docs


@stored
def _run_stored_stage(
    docs: DataFrame, stage: Callable, sf_dir: str, **options: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir, **options)


@stored
def _filter_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop toxic rows eagerly, so scoring uses small batches regardless of downstream config."""
    return docs.filter(model.score("text") < jobs.TOXICITY_THRESHOLD)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    # The excluded ids grow with the corpus, so use a shuffle hash join instead of a broadcast.
    return docs.join(
        excluded.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
