"""Compare job output on the sample tables with reference SQL or Python implementations."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxloom.llm import job_sql, jobs
from rxloom.llm.encoding import default_tokenizer_file
from tests.llm.support import BETWEEN_SPACES, tokenize
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_same_rows, to_sorted_tuples


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_documents, job_sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (jobs.near_duplicate_embeddings, job_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (jobs.benchmark_contamination, job_sql.BENCHMARK_CONTAMINATION_SQL),
        (jobs.license_scan, job_sql.LICENSE_PHRASES_SQL),
    ],
    ids=["near duplicates", "embeddings", "contamination", "licenses"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    expected = run_sql(sql, data_dir)
    assert_same_rows(
        job(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_repeat_removal_summary_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = to_sorted_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert to_sorted_tuples(jobs.repeat_removal(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 200)
    ]


def test_source_mix_approximates_each_source_target(spark, data_dir):
    docs = to_sorted_tuples(
        run_sql("SELECT doc_id, source, text FROM documents", data_dir)
    )
    plan = to_sorted_tuples(jobs.source_mix(spark, data_dir))
    sizes = defaultdict(list)
    sampled_words = Counter()
    targets = {}
    for (doc_id, source, text), row in zip(docs, plan, strict=True):
        assert (
            row[:2] == (doc_id, len(tokenize(text, BETWEEN_SPACES)))
            and row[4] <= 3 * row[1]
        )
        sizes[source].append(row[1])
        sampled_words[source] += row[4]
        targets[source] = row[3]
    assert sum(targets.values()) == pytest.approx(sum(map(sum, sizes.values())))
    words_per_weight = max(
        targets[source] / (n % 3 + 1) for n, source in enumerate(sorted(sizes))
    )
    for n, source in enumerate(sorted(sizes)):
        assert targets[source] == pytest.approx(
            min(words_per_weight * (n % 3 + 1), 3 * sum(sizes[source]))
        )
        assert abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2


def test_token_export_matches_tokenizer_output(spark, data_dir):
    doc_ids, texts = zip(
        *to_sorted_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir))
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    offset = 0
    for doc_id, encoded in zip(
        doc_ids, tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        token_ids = np.array([*encoded.ids, 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_sorted_tuples(jobs.token_export(spark, data_dir)) == expected
