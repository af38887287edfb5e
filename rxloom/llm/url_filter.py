"""Filter corpus pages based on their URL alone.

Allow and block rules cover manually reviewed sites. All other URLs are classified by a logistic
regression on hashed character n-grams of the host and path, trained on a small labelled dataset.
The model also catches mirrors and look-alike sites that aren't on any list.

A short list of rules is compiled into a single expression and needs no shuffle. A DataFrame of
rules, such as a blocklist of millions of sites, is joined on host suffixes and path prefixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, expressions
from rxloom.llm import arrays
from rxloom.llm.corpus import stored
from rxloom.llm.linear import SparseRows, logit, minimize, sigmoid
from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import materialize

# N-gram lengths in bytes. Host and path are first padded with a boundary marker at both ends.
NGRAM_BYTES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRAINING_STEPS = 200


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket, followed by the intercept."""

    weights: np.ndarray

    def score(self, host: ColumnOrName, path: ColumnOrName) -> Column:
        """Return the probability that each URL should be blocked."""

        @F.arrow_udf("double")
        def url_score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            sizes = sum(
                pc.binary_length(part).fill_null(0).to_numpy()
                for part in (hosts, paths)
            )
            margins = np.empty(len(hosts))
            for rows in arrays.slice_by_size(sizes + 4, arrays.CHUNK_BYTES // 16):
                features = hash_url_ngrams(
                    hosts[rows], paths[rows], len(self.weights) - 1
                )
                margins[rows] = features.margins(self.weights)
            return pa.array(sigmoid(margins))

        return url_score(host, path)


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` without its query and fragment.

    The host is everything between the first ``://`` and the path. A null URL, or one without
    ``://``, yields an empty host and path.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def train_url_model(
    labelled: DataFrame,
    *,
    buckets: int = 2**16,
    max_examples: int = 20_000,
    weight_variance: float = 100.0,
) -> UrlModel:
    """Train on a DataFrame with a ``url`` and a ``blocked`` label (1 to block, 0 to allow).

    Rows with any other label are dropped, and the rest are deduplicated by host, path and label.
    Training uses a deterministic sample of at most ``max_examples`` rows. If the sample has a
    single class, the model always predicts it; if it is empty, the model allows every URL.
    """
    label = F.col("blocked").cast("int")
    examples = (
        labelled.filter(label.isin(0, 1))
        .select(*parse_host_and_path("url"), label)
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    labels = sample["blocked"].to_numpy()
    positive_rate = labels.sum() / max(len(labels), 1)
    weights = np.append(np.zeros(buckets), logit(positive_rate))
    if positive_rate in (0, 1):
        return UrlModel(weights)

    features = hash_url_ngrams(
        sample["host"].combine_chunks(), sample["path"].combine_chunks(), buckets
    )
    l2_penalty = np.append(np.full(buckets, 1 / weight_variance), 0)

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + l2_penalty @ weights**2 / 2
        return (
            loss,
            features.gradient(sigmoid(margins) - labels, len(weights))
            + l2_penalty * weights,
        )

    return UrlModel(minimize(log_loss, weights, _TRAINING_STEPS))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns for each ``url``.

    The longest matching rule sets the verdict, and ``rule`` holds its host and path. Ties go to the
    longer host, then to block rules. If no rule matches, ``rule`` is null and the page is blocked
    when its score is at least ``threshold``.

    ``rules`` may be a DataFrame of any size with ``verdict``, ``host`` and ``path`` columns. Null
    paths are treated as empty, and rows missing a verdict or host are ignored. The join may shuffle
    ``pages``, so drop the page contents first.

    Rows are classified independently and all are returned, including duplicates and rows with
    nulls. URLs are never truncated. Other columns pass through unless named like an output column.
    """
    host, path = parse_host_and_path("url")
    parsed = pages.withColumns({"host": host, "path": path})
    if isinstance(rules, DataFrame):
        with_rule = _with_matching_rule(parsed, _deduplicate_rules(rules))
    else:
        with_rule = parsed.withColumn("rule", _match_longest_rule(rules))
    scored = with_rule.withColumn("score", model.score("host", "path"))
    model_verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.withColumns(
        {
            "rule": F.col("rule.name"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    )


def hash_url_ngrams(hosts: pa.Array, paths: pa.Array, buckets: int) -> SparseRows:
    """Build a sparse feature matrix with a row per URL and an entry per host or path n-gram.

    Host and path are hashed and normalized separately, so a long path can't outweigh the host.
    """
    entries = []
    for part, texts in enumerate((hosts, paths)):
        data, bounds = arrays.flatten_bytes(texts)
        marker_positions = np.repeat(bounds, 2)[1:-1]
        padded = np.insert(
            np.frombuffer(data, np.uint8).astype(np.uint64), marker_positions, 256
        )
        bounds = bounds + 2 * np.arange(len(bounds))
        row_ids = arrays.bounds_to_segment_ids(bounds)
        scale = 1 / np.sqrt(np.diff(bounds) * len(NGRAM_BYTES))
        hashes = np.full(len(padded) + 1, part, np.uint64)
        for length in range(1, max(NGRAM_BYTES) + 1):
            hashes = arrays.mix64(hashes[:-1] * np.uint64(257) + padded[length - 1 :])
            if length in NGRAM_BYTES:
                valid_starts = np.flatnonzero(
                    row_ids[: len(hashes)] == row_ids[length - 1 :]
                )
                columns = (hashes[valid_starts] % np.uint64(buckets)).astype(np.int64)
                entries.append(
                    (row_ids[valid_starts], columns, scale[row_ids[valid_starts]])
                )
    return SparseRows(len(hosts), *map(np.concatenate, zip(*entries)))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest match for ``host`` and ``path``, or null."""
    if invalid := [
        rule
        for rule in rules
        if rule.verdict not in ("allow", "block") or not rule.host
    ]:
        raise ValueError(f"a rule needs a host and must allow or block: {invalid[0]}")

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = []
    for verdict, host, path in sorted(rules, key=precedence, reverse=True):
        host = host.encode().lower().decode()
        decision = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        match_exprs.append(F.when(is_match, decision))
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one ``verdict`` per ``domain`` and ``prefix``. Block takes precedence over allow."""
    normalized = rules.filter("verdict IS NOT NULL AND host <> ''").select(
        _ascii_lower("host").alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    if invalid := normalized.filter("verdict NOT IN ('allow', 'block')").first():
        raise ValueError(f"a rule must allow or block: {invalid}")
    return materialize(
        normalized.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )


def _with_matching_rule(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Add the longest matching ``rule``. URLs that no rule can distinguish share one lookup."""
    max_length_exprs = expressions(
        "max(regexp_count(domain, '[.]')) + 1", "max(length(prefix))"
    )
    max_labels, max_prefix_length = (
        value or 0 for value in listed.agg(*max_length_exprs).first()
    )
    join_key = F.struct(
        F.substring_index("host", ".", -max_labels).alias("host"),
        F.substring("path", 1, max_prefix_length).alias("path"),
    )
    matches = _join_longest_rule(
        pages.select(join_key.alias("address")).distinct(), listed
    )
    # Name the join key after a column that is overwritten anyway, to avoid clobbering user columns.
    keyed = pages.drop("rule").withColumn("verdict", join_key)
    return lookup_join(keyed, matches.toDF("verdict", "rule"), "verdict").drop(
        "verdict"
    )


@stored
def _join_longest_rule(addresses: DataFrame, listed: DataFrame) -> DataFrame:
    """Return each matched ``address`` with its longest matching ``rule``.

    Each path is probed once per distinct prefix length in its domain's rules, not once per rule.
    """
    prefix_lengths = listed.groupBy("domain").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )
    host_suffixes = addresses.selectExpr(
        "address",
        "explode(sequence(1, regexp_count(address.host, '[.]') + 1)) AS labels",
    ).selectExpr("address", "substring_index(address.host, '.', -labels) AS domain")
    path_prefixes = (
        lookup_join(host_suffixes, prefix_lengths, "domain", "inner")
        .selectExpr("address", "domain", "explode(lengths) AS length")
        .filter("length <= length(address.path)")
        .selectExpr("address", "domain", "left(address.path, length) AS prefix")
    )
    longest_match_sql = """max_by(struct(domain || prefix AS name, verdict),
        struct(length(domain || prefix), length(domain))) AS rule"""
    matches = lookup_join(path_prefixes, listed, ["domain", "prefix"], "inner")
    return matches.groupBy("address").agg(F.expr(longest_match_sql))


def _ascii_lower(host: ColumnOrName) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
