"""Test rules against a reference matcher and the model on held-out sites. All URLs are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxloom.llm.jobs import URL_RULES, url_filtering, classify_pages
from rxloom.llm.url_filter import (
    NGRAM_BYTES,
    UrlModel,
    UrlRule,
    filter_urls,
    hash_url_ngrams,
    train_url_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, create_df, to_sorted_tuples

BLOCKED_TOPICS = ("casino", "pills", "jackpot", "warez")
ALLOWED_TOPICS = ("library", "recipes", "museum", "garden", "physics")
BLOCK_ALL = UrlModel(np.array([0.0, 9.0]))


def plain_rule(url: str | None, rules=URL_RULES) -> tuple:
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def random_labelled_urls(rng: random.Random, size: int) -> list[tuple[str, int]]:
    """Generate labelled URLs, one per site, with a topic keyword embedded in the host or path."""
    rows = []
    for _ in range(size):
        blocked = int(rng.random() < 0.3)
        parts = ["".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(2)]
        parts[rng.randrange(2)] += rng.choice(
            BLOCKED_TOPICS if blocked else ALLOWED_TOPICS
        )
        rows.append(
            (f"https://{parts[0]}.test/{parts[1]}/{rng.randrange(999)}", blocked)
        )
    return rows


def create_labelled_urls_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "url string, blocked int", rows))


def create_rules_df(spark, rules):
    return create_df(spark, "verdict string, host string, path string", rules)


@pytest.mark.parametrize("as_table", [False, True])
def test_rule_verdicts_match_reference(spark, as_table):
    rules = create_rules_df(spark, URL_RULES) if as_table else URL_RULES
    hosts = (
        "com a.com example.com myexample.com WWW.Example.COM a.www.example.com".split()
    )
    hosts += [
        "net",
        "a.net",
        "planet",
        "a.net:80",
        "me@a.net",
        "a.com.",
        "É.İ.net",
        "",
        "a.org",
    ]
    paths = (
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/1?a=/#b",
        "?/fr/",
        "#/fr/",
        "/fr/\n://a.com/",
    )
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        *EDGE_CASE_TEXTS,
        "a.com/en/",
        "://a.net/es/",
        "x?to=ftp://a.net/fr/",
        urls[1],
    ]
    pages_df = create_labelled_urls_df(spark, [(url, n) for n, url in enumerate(urls)])
    result_df = filter_urls(pages_df, BLOCK_ALL, rules)
    reference_matches = enumerate(map(plain_rule, urls))
    expected = [
        (n, *parsed, verdict or "block") for n, (*parsed, verdict) in reference_matches
    ]
    assert (
        to_sorted_tuples(result_df, "blocked", "host", "path", "rule", "verdict")
        == expected
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    pages_df = create_df(
        spark, "url string, rule int, verdict int", [("http://a.test/xy", 1, 1)]
    )
    rules = [UrlRule("block", "test", "/xy"), UrlRule("allow", "A.test", "/")]
    assert to_sorted_tuples(
        filter_urls(pages_df, BLOCK_ALL, rules), "rule", "verdict"
    ) == [("a.test/", "allow")]
    result_df = filter_urls(
        pages_df, BLOCK_ALL, [*rules, UrlRule("block", "a.test", "/")]
    )
    assert to_sorted_tuples(result_df, "verdict") == [("block",)]
    assert "Exchange" not in executed_plan(result_df)
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(pages_df, BLOCK_ALL, [UrlRule("deny", "test")])


def test_rule_table_matches_rule_list_for_nested_and_conflicting_rules(spark):
    rng = random.Random(5)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        labels = rng.choices(["a", "B", "ab", "é", ""], k=rng.randint(0, max_parts))
        path = "/" + "".join(rng.choices("xé/", k=max_parts))
        return (
            ".".join([*labels, rng.choice(["test", "est"])]),
            path[: rng.randint(0, 9)],
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path(2))
        for _ in range(90)
    ]
    urls = [("http://" + "".join(random_host_and_path(4)), n) for n in range(2000)]
    pages_df = create_labelled_urls_df(spark, urls).withColumns(
        dict.fromkeys(["address", "domain"], F.lit(1))
    )
    table_result = filter_urls(
        pages_df, BLOCK_ALL, create_rules_df(spark, rules)
    ).toArrow()
    assert_same_rows(
        table_result,
        filter_urls(pages_df, BLOCK_ALL, rules).select(table_result.column_names),
    )
    assert len(table_result["rule"].unique()) > 40


def test_rule_table_ignores_incomplete_rows_but_rejects_unknown_verdict(spark):
    pages_df = create_df(spark, "url string", [("http://a.test/x",), (None,)])
    incomplete_rules = [(None, "a.test", "/x"), ("allow", None, "/"), ("allow", "", "")]
    for rules, name in [
        ([], None),
        (incomplete_rules, None),
        ([*incomplete_rules, ("allow", "TEST", None)] * 2, "test"),
    ]:
        result_df = filter_urls(pages_df, BLOCK_ALL, create_rules_df(spark, rules))
        assert to_sorted_tuples(result_df, "url", "rule") == [
            (None, None),
            ("http://a.test/x", name),
        ]
    assert filter_urls(
        pages_df.limit(0), BLOCK_ALL, create_rules_df(spark, URL_RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(
            pages_df, BLOCK_ALL, create_rules_df(spark, [("deny", "test", "/")])
        )


def test_skewed_site_does_not_cause_join_explosion(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # One site has a third of the pages and rules, so joining on site would yield five billion pairs.
    sections_df = spark.range(300_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'big', string(id)) || '.test' AS host",
        "'/' || id || '/' AS path",
    )
    tables = {
        "pages": sections_df.selectExpr(
            "id AS page_id", "'http://a.' || host || path || 'x' AS url"
        ),
        "rules": sections_df.filter("id % 2 = 0").selectExpr(
            "'block' AS verdict", "host", "path"
        ),
        "url_labels": create_labelled_urls_df(spark, []),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = url_filtering(
        spark, str(tmp_path), rules_dir=str(tmp_path / "rules.parquet")
    )
    counts_df = result_df.groupBy(F.col("page_id") % 2, "verdict").count()
    assert to_sorted_tuples(counts_df) == [(0, "block", 150_000), (1, "allow", 150_000)]


def test_model_generalizes_to_unseen_sites(spark):
    model = train_url_model(
        create_labelled_urls_df(spark, random_labelled_urls(random.Random(1), 600))
    )
    held_out = random_labelled_urls(random.Random(2), 1000)
    held_out.append(
        ("https://bigjackpotcasino.test/" + "".join(map(chr, range(256, 50_000))), 1)
    )
    verdicts = to_sorted_tuples(
        filter_urls(create_labelled_urls_df(spark, held_out), model),
        "url",
        "blocked",
        "verdict",
    )
    misclassified = [
        url for url, blocked, verdict in verdicts if blocked != (verdict == "block")
    ]
    assert len(misclassified) <= 10 and held_out[-1][0] not in misclassified


def test_fitted_weights_match_newtons_method(spark):
    rows = random_labelled_urls(random.Random(3), 200)
    model = train_url_model(
        create_labelled_urls_df(spark, rows * 2), buckets=64, weight_variance=4
    )
    hosts, paths = (
        pa.array([plain_rule(url)[part] for url, _ in rows]) for part in (0, 1)
    )
    ngrams = hash_url_ngrams(hosts, paths, 64)
    design = np.zeros((len(rows), 65))
    np.add.at(design, (ngrams.rows, ngrams.columns), ngrams.values)
    design[:, -1], penalty, weights = 1, np.diag([1 / 4] * 64 + [0]), np.zeros(65)
    for _ in range(20):
        scores = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (scores - [label for _, label in rows]) + penalty @ weights
        )
        weights -= np.linalg.solve(
            design.T * (scores * (1 - scores)) @ design + penalty, gradient
        )
    assert model.weights == pytest.approx(weights, abs=0.03)


def test_each_ngram_maps_to_one_bucket_and_never_spans_urls():
    hosts = ["abcabc", "", "abc", "é"]
    paths = ["", "abc", "/", ""]
    ngrams = hash_url_ngrams(pa.array(hosts), pa.array(paths), 2**40)
    expected_ngrams = [
        (row, (part, padded[start : start + size]))
        for part, texts in enumerate((hosts, paths))
        for size in NGRAM_BYTES
        for row, padded in enumerate(b"^%s^" % text.encode() for text in texts)
        for start in range(len(padded) - size + 1)
    ]
    assert ngrams.rows.tolist() == [row for row, _ in expected_ngrams]
    pairs = {
        (ngram, column) for (_, ngram), column in zip(expected_ngrams, ngrams.columns)
    }
    assert len(pairs) == len({ngram for ngram, _ in pairs}) == len(set(ngrams.columns))


def test_training_sample_is_independent_of_row_order(spark):
    rows = random_labelled_urls(random.Random(4), 300)
    invalid_rows = [(None, None), ("http://a.test/", 7)]
    input_dfs = create_labelled_urls_df(spark, rows), create_labelled_urls_df(
        spark, rows[::-1] + invalid_rows + rows[:50]
    )
    first_model, second_model = (
        train_url_model(df, max_examples=100) for df in input_dfs
    )
    assert (first_model.weights == second_model.weights).all()


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([0], "allow"), ([1], "block")]
)
def test_too_few_labels_yield_constant_verdict(spark, labels, verdict):
    examples_df = create_labelled_urls_df(spark, [(None, label) for label in labels])
    pages_df = create_df(
        spark, "page_id long, url string", [(None, None), (1, "http://a.test/")] * 2
    )
    assert (
        to_sorted_tuples(classify_pages(pages_df, examples_df), "verdict")
        == [(verdict,)] * 4
    )
    assert classify_pages(pages_df.limit(0), examples_df).isEmpty()
