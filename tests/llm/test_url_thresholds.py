"""Test thresholds against brute-force counts and on held-out sites. All URLs are synthetic."""

import random
from math import inf

import pytest

from rxloom.llm.jobs import url_filtering
from rxloom.llm.url_thresholds import (
    NUM_THRESHOLDS,
    blocking_threshold,
    held_out_scores,
    compute_operating_points,
)
from tests.llm.test_url_filter import random_labelled_urls, create_labelled_urls_df
from tests.support import create_df, to_sorted_tuples


def test_operating_points_match_brute_force_counts(spark):
    rng = random.Random(1)
    scores = [0.0, 0.5, 0.5, 1.0, *(rng.random() for _ in range(300))]
    rows = [(int(rng.random() < score), score) for score in scores]
    expected = []
    for threshold in (i / NUM_THRESHOLDS for i in range(NUM_THRESHOLDS)):
        labels = [blocked for blocked, score in rows if score >= threshold]
        recall = sum(labels) / sum(blocked for blocked, _ in rows)
        expected.append((threshold, sum(labels) / len(labels), recall))
    assert (
        compute_operating_points(create_df(spark, "blocked int, score double", rows))
        == expected
    )


def test_folds_are_grouped_by_site_to_prevent_label_leakage(spark):
    rng = random.Random(2)
    sites = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(120)]
    rows = [
        (f"http://{subdomain}.{site}.test/", int(i % 3 == 0))
        for i, site in enumerate(sites)
        for subdomain in ("www", "shop", "news", "m")
    ]
    scores_df = held_out_scores(create_labelled_urls_df(spark, rows * 2), folds=3)
    site_folds = {
        (host.partition(".")[2], fold)
        for host, fold in to_sorted_tuples(scores_df, "host", "fold")
    }
    assert (scores_df.count(), len(site_folds)) == (len(rows), len(sites))
    assert all(
        point.precision < 0.6
        for point in compute_operating_points(scores_df)
        if point.recall > 0.5
    )


def test_target_precision_approximately_holds_on_unseen_sites(spark, tmp_path):
    def generate_noisy_urls(seed: int, size: int) -> list[tuple[str, int]]:
        """Generate URLs with label noise: about 40% of the "pills" sites are labelled allowed."""
        rng = random.Random(seed)
        rows = random_labelled_urls(rng, size)
        return [
            (url, int(rng.random() < 0.6) if "pills" in url else blocked)
            for url, blocked in rows
        ]

    pages = [
        (page_id, *row) for page_id, row in enumerate(generate_noisy_urls(4, 3000))
    ]
    create_df(spark, "page_id long, url string, truth int", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    create_labelled_urls_df(spark, generate_noisy_urls(3, 1500)).write.parquet(
        str(tmp_path / "url_labels.parquet")
    )
    blocked_df = url_filtering(spark, str(tmp_path), min_precision=0.98).filter(
        "verdict = 'block'"
    )
    true_labels = [
        pages[page_id][2] for (page_id,) in to_sorted_tuples(blocked_df, "page_id")
    ]
    assert sum(true_labels) / len(true_labels) > 0.95
    assert sum(true_labels) > 0.7 * sum(label for *_, label in pages)


@pytest.mark.parametrize("rows", [[], [(None, 0), ("http://a.test/", None), ("", 7)]])
def test_model_blocks_nothing_without_positive_labels(spark, rows):
    assert blocking_threshold(create_labelled_urls_df(spark, rows), 0.5, folds=2) == inf
    with pytest.raises(ValueError, match="two folds"):
        blocking_threshold(create_labelled_urls_df(spark, rows), 0.5, folds=1)
