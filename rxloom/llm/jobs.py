"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label), ``pages``
(page_id, url), ``url_labels`` (url, blocked), and ``conversations`` and ``rejected_conversations``
(conv_id, turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm import (
    decontamination,
    importance,
    licenses,
    mixing,
    repeats,
    token_store,
)
from rxloom.llm.corpus import sample_by_id, stored, select_deduplicated_texts
from rxloom.llm.digests import compute_id_list_digests
from rxloom.llm.embedding_duplicates import CollisionSearch, embedding_duplicates
from rxloom.llm.near_duplicates import near_duplicates
from rxloom.llm.periodic_runs import collapse_runs
from rxloom.llm.preferences import format_preferences
from rxloom.llm.prefix_trie import build_prefix_trie, count_shared_turns
from rxloom.llm.toxicity import (
    ToxicityModel,
    deduplicate_labelled_texts,
    train_toxicity_model,
)
from rxloom.llm.url_filter import UrlRule, filter_urls, train_url_model
from rxloom.llm.url_thresholds import blocking_threshold
from rxloom.sources.scratch import scratch_folder

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

# Allow and block rules for hosts and paths. These take precedence over the model.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out split.

    Rows are scored independently, so rows with null or duplicate ids are preserved.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    score = model.score("text").alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by phrase match or similarity to a notice template."""
    matches = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return removal statistics per document."""
    cleaned = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), length=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 3-word shingle Jaccard similarity >= 0.85, keeping one per cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label by cosine similarity >= 0.98, keeping one per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_duplicates(embeddings, CollisionSearch(threshold=0.98))


def quality_selection(
    spark: SparkSession, data_dir: str, *, max_target_documents: int = 200_000
) -> DataFrame:
    """Select documents that resemble those labelled as high quality.

    The target model is fitted on at most ``max_target_documents`` positive examples. The sampling
    fraction is the positive label rate, or 1 if there are no labels. Held-out labels are excluded
    from both.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = _select_training_labels(
        docs, read_table(spark, data_dir, "labels"), "quality"
    )
    target = sample_by_id(
        select_deduplicated_texts(docs),
        labels.filter("quality = 1"),
        max_target_documents,
    )
    resampled = importance.importance_resample(
        docs, target, _compute_positive_rate(labels, "quality", default=1.0)
    )
    return resampled.withColumn("held_out", is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with at most three epochs per source."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    sampled_size = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "repeats", "source"
    )


def token_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return per-document checksums."""
    return export_and_checksum_tokens(
        read_table(spark, data_dir, "documents"), output_dir
    )


def preference_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and its rejected version as a prompt and two masked completions."""
    table_names = ("conversations", "rejected_conversations")
    return format_preferences(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation prefix trie, with the number of words saved by prefix sharing."""
    return build_trie_report(read_table(spark, data_dir, "conversations"))


def conversation_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's shared prefix turns and flag those contained in another."""
    return count_shared_turns(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def url_filtering(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_dir: str | None = None,
    min_precision: float | None = None,
) -> DataFrame:
    """Allow or block each page using URL rules, falling back to a trained model.

    ``rules_dir`` points to a Parquet table (verdict, host, path) that replaces the default rules.
    If ``min_precision`` is set, the blocking threshold is tuned to reach it on held-out sites.
    """
    pages, url_labels = (
        read_table(spark, data_dir, name) for name in ("pages", "url_labels")
    )
    rules = spark.read.parquet(rules_dir) if rules_dir else URL_RULES
    if min_precision is None:
        return classify_pages(pages, url_labels, rules)
    return classify_pages(
        pages, url_labels, rules, blocking_threshold(url_labels, min_precision)
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periodic runs of words in each document and report the one with the most repeats."""
    return run_report(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_toxicity_model_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on documents labelled toxic, using negative labels only to estimate the class prior.

    As in training, duplicate texts count once towards the prior.
    """
    labels = _select_training_labels(docs, labels, "toxic")
    prior = _compute_positive_rate(
        deduplicate_labelled_texts(select_deduplicated_texts(docs), labels),
        "toxic",
        default=0.0,
    )
    return train_toxicity_model(docs, labels.filter("toxic = 1"), prior)


@stored
def mix_plan(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """Compute each document's repeat count in the default data mix.

    ``quality`` optionally overrides the built-in score per ``doc_id``, for example with
    ``exp(log_weight / n_grams)`` from importance resampling. Unscored documents are sampled last.
    """
    sizes = mixing.measure_documents(docs)
    if quality is not None:
        sizes = sizes.drop("quality").join(
            quality.select("doc_id", "quality"), "doc_id", "left"
        )
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, budget_share=1.0, max_epochs=3)


def export_and_checksum_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each record's offset, length and checksum.

    Without ``output_dir``, the store lasts only as long as the Spark application.
    """
    spark = docs.sparkSession
    path = output_dir or str(scratch_folder(spark, "tokens"))
    token_store.write_token_store(docs, path, end_id=2)
    records = token_store.read_token_store(spark, path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node's metrics and a checksum of the conversation ids ending there."""
    nodes, terminals = build_prefix_trie(turns, conversations)
    digests = compute_id_list_digests(terminals, "node", "conv_id").hint("shuffle_hash")
    metric_columns = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    nodes_with_digests = nodes.join(digests, "node", "left")
    return nodes_with_digests.select(
        "conv_id", "depth", "parent_conv_id", *metric_columns, digest
    )


def classify_pages(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = URL_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page using ``rules`` and a model trained on ``url_labels``."""
    model = train_url_model(url_labels)
    classified = filter_urls(pages.select("page_id", "url"), model, rules, threshold)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


@stored
def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and run and text checksums.

    Ties go to the first run. The most repeated run's columns are null if there are no runs.
    """
    top_run_expr = """aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best)) AS worst"""
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    collapsed = collapse_runs(docs, min_words=24, min_repeats=3, keep_spacing=False)
    return collapsed.selectExpr("*", top_run_expr).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "worst.*",
        "1000 * worst.length DIV worst.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def _select_training_labels(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    training_labels = labels.select("doc_id", name).filter(
        ~is_held_out() & F.col(name).isin(0, 1)
    )
    return training_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def _compute_positive_rate(labels: DataFrame, name: str, default: float) -> float:
    return labels.agg(F.coalesce(F.avg(name), F.lit(default))).first()[0]
