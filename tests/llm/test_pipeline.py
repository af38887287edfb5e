import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rxloom.llm.encoding import default_tokenizer_file
from rxloom.llm.token_store import read_token_index
from rxloom.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

TOXIC = range(40)
COPIES = (301, 302, 305)
LEAKED = 303
SMALL_SOURCE = range(40, 50)
LONG_DOC_ID = 304


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Generate synthetic documents, some containing fake toxic terms or benchmark text."""
    rng = random.Random(1)
    corpus = {doc_id: random_text(rng, 80, vocabulary=10**6) for doc_id in range(300)}
    corpus |= {doc_id: f"{corpus[doc_id]} snarkle zorbic snarkle" for doc_id in TOXIC}
    corpus |= {COPIES[0]: corpus[41].upper(), COPIES[1]: f"{corpus[41]} and more"}
    # Inject content at the end of the long texts to catch truncation.
    long_texts = [random_text(rng, 40_000, vocabulary=10**6) for _ in range(3)]
    corpus |= {
        1: f"{long_texts[0]} {corpus[1]}",
        LONG_DOC_ID: long_texts[1],
        COPIES[2]: f"{long_texts[1]} again",
    }
    corpus[LEAKED] = f"{long_texts[2]} {random_text(random.Random(2), 12)}"
    return corpus | dict(enumerate(EDGE_CASE_TEXTS, start=400))


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, texts[n], None, None if n in SMALL_SOURCE else "web", None) for n in texts
    ]
    tables = {
        "documents": create_df(
            spark, SCHEMA, [*rows, rows[45], (None, "no id", None, None, None)]
        ),
        "labels": create_df(
            spark,
            "doc_id long, toxic int",
            [
                *((n, int(n in TOXIC)) for n in range(0, 300, 2)),
                (None, 1),
                (1, None),
                (0, 1),
            ],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, random_text(random.Random(2), 30))]
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_filter_drops_only_expected_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_drops = [list(TOXIC), [*COPIES, 45, None], [LEAKED]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_drops):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        dropped = Counter(to_sorted_tuples(docs_df, "doc_id")) - Counter(
            to_sorted_tuples(filtered_df, "doc_id")
        )
        assert dropped == Counter((doc_id,) for doc_id in expected_ids)
        docs_df = filtered_df


def test_token_store_contains_mix_of_filtered_documents(
    spark, data_dir, texts, output_dir
):
    records = to_sorted_tuples(corpus_pipeline.run(spark, data_dir, output_dir))
    repeats = Counter(doc_id for doc_id, *_ in records)
    assert not {*TOXIC, *COPIES, LEAKED} & set(repeats)
    assert {doc_id for doc_id, count in repeats.items() if count > 1} == set(
        SMALL_SOURCE
    )
    assert {repeats[doc_id] for doc_id in SMALL_SOURCE} == {3}
    assert read_token_index(spark, output_dir).count() == len(records) > 250

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    offset = 0
    for doc_id, start, n_tokens, checksum in records:
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4"
        )
        assert (start, n_tokens, checksum) == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += n_tokens


def test_mixes_and_encodes_long_text_without_truncation(spark, data_dir, texts):
    text = texts[LONG_DOC_ID]
    docs_df = create_df(spark, SCHEMA, [(1, text, None, None, None)])
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(docs_df)
    token_ids = (
        Tokenizer.from_file(default_tokenizer_file())
        .encode(text, add_special_tokens=False)
        .ids
    )
    stored_df = corpus_pipeline.write_tokens(spark, mixed_df, data_dir)
    assert to_sorted_tuples(stored_df, "ids_crc32") == [
        (zlib.crc32(np.array([*token_ids, 2], "<u4")),)
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, data_dir, name):
    assert not to_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](
            spark, create_df(spark, SCHEMA, []), data_dir
        )
    )
