import random
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxloom.llm import importance, jobs
from rxloom.llm.corpus import uniform_draw
from rxloom.llm.importance import SMOOTHING, importance_resample
from tests.llm.support import (
    texts_by_id,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples


def test_samples_by_likelihood_ratio_weights(spark):
    docs_df = create_documents_df(spark, list(enumerate(["apple", "pear"] * 5_000)))
    target_df = create_documents_df(
        spark, list(enumerate(["apple"] * 3_000 + ["PEAR"] * 1_000))
    )
    results = to_sorted_tuples(
        importance_resample(docs_df, target_df, 0.05),
        "doc_id",
        "log_weight",
        "selected",
    )
    apple_ratio, pear_ratio = (np.array([3_000, 1_000]) + SMOOTHING) / (
        2_000 + SMOOTHING
    )
    assert [row[1] for row in results[:2]] == pytest.approx(
        np.log([apple_ratio, pear_ratio])
    )
    is_apple = [doc_id % 2 == 0 for doc_id, _, selected in results if selected]
    assert len(is_apple) == 500
    assert np.mean(is_apple) == pytest.approx(0.75, abs=0.06)


def test_sample_matches_gumbel_top_k_of_reference_ngram_model(spark):
    rng = random.Random(2)
    raw_texts = [random_text(rng, rng.randrange(12), 6) for _ in range(400)]
    target_texts = [random_text(rng, 40, 3) for _ in range(30)]

    def extract_ngrams(text: str) -> list:
        bigrams = pairwise(text.split())
        return [*text.split(), *((a, b) if a != b else "stutter" for a, b in bigrams)]

    target_counts, raw_counts = (
        Counter(g for text in texts for g in extract_ngrams(text))
        for texts in (target_texts, raw_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        g: log((target_counts[g] + SMOOTHING) / (n * scale + SMOOTHING))
        for g, n in raw_counts.items()
    }
    log_weights = [
        sum(log_ratios[ngram] for ngram in extract_ngrams(text)) for text in raw_texts
    ]
    docs_df = create_documents_df(spark, list(enumerate(raw_texts)))
    uniform_draws = dict(to_sorted_tuples(docs_df.select("doc_id", uniform_draw(0))))
    ranking = sorted(
        uniform_draws, key=lambda n: log(-log(uniform_draws[n])) - log_weights[n]
    )

    target_df = create_documents_df(spark, list(enumerate(target_texts)))
    result_df = importance_resample(docs_df, target_df, 0.25, buckets=1_000_003)
    assert [
        weight for _, weight in to_sorted_tuples(result_df, "doc_id", "log_weight")
    ] == pytest.approx(log_weights)
    assert to_sorted_tuples(result_df, "draw_rank", "doc_id", "selected") == [
        (rank, doc_id, rank <= 100) for rank, doc_id in enumerate(ranking, start=1)
    ]


def test_breaks_ties_by_doc_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "uniform_draw", lambda _: F.lit(0.5))
    docs_df = create_documents_df(spark, [(n, "same") for n in (7, -2, 3)])
    result_df = importance_resample(docs_df, docs_df, 1)
    assert to_sorted_tuples(result_df, "doc_id", "draw_rank") == [
        (-2, 1),
        (3, 2),
        (7, 3),
    ]


def test_word_order_affects_weights(spark):
    docs_df = create_documents_df(
        spark, list(enumerate(["dog bites man", "man bites dog"] * 100))
    )
    result_df = importance_resample(docs_df, docs_df.filter("doc_id % 2 = 0"), 0.5)
    (_, ngram_count, matching_weight), (_, _, reversed_weight) = to_sorted_tuples(
        result_df, "doc_id", "n_grams", "log_weight"
    )[:2]
    assert ngram_count == 5 and matching_weight > 0 > reversed_weight


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [*(random_text(rng, 20) for _ in range(40)), random_text(rng, 250_000)]
    )
    docs_df = create_documents_df(spark, rows)
    empty_df = create_documents_df(spark, [])
    baseline = to_sorted_tuples(importance_resample(docs_df, empty_df, 0.5))
    assert [row[0] for row in baseline] == sorted(texts_by_id(rows))
    assert {row[2] for row in baseline} == {0} and max(
        row[1] for row in baseline
    ) == 499_999
    assert (
        to_sorted_tuples(importance_resample(docs_df.coalesce(1), empty_df, 0.5))
        == baseline
    )
    assert (
        to_sorted_tuples(importance_resample(docs_df, empty_df, 0.5, seed=1))
        != baseline
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_sorted_tuples(
        importance_resample(
            create_documents_df(spark, []), create_documents_df(spark, [(1, "a")]), 0.5
        )
    )


def test_prefers_high_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = jobs.quality_selection(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    quality, selected = np.array(to_sorted_tuples(labelled_df, "quality", "selected")).T
    assert selected[quality == 1].mean() > 0.93
    assert selected[quality == 0].mean() < 0.03
