"""Detect benchmark contamination in training documents using a positional index."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm.corpus import merge_spans, stored
from rxloom.llm.positional_index import find_phrases, build_index_rows, get_word_counts
from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import materialize

# Matches one index term in ASCII-lowercased text.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@stored
def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Like :func:`overlap_in_index`, but build a temporary index from ``docs`` first."""
    return _compute_overlap(
        materialize(build_index_rows(docs)), benchmark, window, slop
    )


@stored
def overlap_in_index(
    index: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the n-gram overlap between each indexed document and ``benchmark``.

    A match is any ``window`` consecutive words from an item's ``text``, allowing up to ``slop``
    intervening words. Shorter items must match in full, and items with no words never match.
    Each row contains ``doc_id``, ``n_words``, the sorted matching word ``spans``, their total
    length ``n_hit``, and the sorted distinct ``item_ids``.

    Items may be duplicated or share an ``item_id``. Items with a null id contribute to ``spans``
    but not to ``item_ids``. See :mod:`rxloom.llm.corpus` for how document edge cases are handled.
    """
    return _compute_overlap(index, benchmark, window, slop)


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct word n-gram (``phrase``)."""
    if window < 1:
        raise ValueError(f"a window needs a word, not {window}")
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id", F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    phrase = F.array_join(F.slice("words", F.col("start"), window), " ")
    return ngrams.select("item_id", phrase.alias("phrase")).distinct()


def _compute_overlap(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    ngrams = materialize(extract_benchmark_ngrams(benchmark, window))
    matches = find_phrases(index, ngrams, slop)
    spans_by_doc = merge_spans(matches.drop("phrase")).groupBy("doc_id")
    hits = spans_by_doc.agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
    )
    item_matches = lookup_join(
        matches.select("doc_id", "phrase").distinct(), ngrams, "phrase", "inner"
    )
    items = item_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        get_word_counts(index)
        .join(hits.join(items, "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "zeroifnull(n_hit) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )
