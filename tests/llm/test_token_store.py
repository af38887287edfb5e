import json
import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxloom.llm.encoding import Encoder, default_tokenizer_file
from rxloom.llm.token_store import read_token_index, read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"aZé7٣日🙂'.,!?-_ \n\t\r\x0b\x1c\x7f\x85\xa0   　́",
    *("'s", "'ll", "'re", "à", "×", "q", "  ", "\n\n", "...", "word", "<|endoftext|>"),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)

ROWS = with_edge_case_rows(
    [
        *(random_text(random.Random(n), 20, 50) for n in range(400)),
        random_text(random.Random(1), 250_000),
    ]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(default_tokenizer_file(), end_id=2)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("tokens") / "a store"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        create_documents_df(session, ROWS), str(path), dictionary_bytes=2_000
    )
    return path


def expected_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpacked(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]


@given(texts=st.lists(st.one_of(EDGE_CASE_TEXT_STRATEGY, st.text()), min_size=1))
@settings(deadline=None, database=None, max_examples=500)
def test_piecewise_encoding_matches_whole_text_encoding(tokenizer, encoder, texts):
    assert unpacked(encoder, texts) == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_large_batch_encoding_matches_tokenizer(tokenizer, encoder):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(20)))
        for _ in range(25_000)
    ]
    assert unpacked(encoder, texts) == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_supports_other_tokenizer_type_and_large_end_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = list(EDGE_CASE_TEXTS[1:])
    word_tokenizer = Tokenizer.from_file(path)
    expected = [
        [*expected_token_ids(word_tokenizer, text)[:-1], 70_000] for text in texts
    ]
    assert unpacked(Encoder(path, end_id=70_000), texts) == expected


def test_round_trips_all_rows_in_order(spark, store, tokenizer):
    records = to_sorted_tuples(
        read_token_store(spark, str(store)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, counts, ids = map(list, zip(*records))
    expected = [
        (doc_id, expected_token_ids(tokenizer, text))
        for doc_id, text in ROWS
        if doc_id is not None
    ]
    assert sorted(zip(doc_ids, ids)) == sorted(expected)
    assert doc_ids == sorted(doc_ids) and counts == list(map(len, ids))
    assert starts == list(accumulate(counts[:-1], initial=0))


def test_reads_documents_by_id(spark, store, tokenizer):
    filtered_df = read_token_store(
        spark, str(store), "doc_id IN (5, 7, 8, 300)", packed=True
    )
    expected = [
        np.array(expected_token_ids(tokenizer, ROWS[n][1]), "<u4").tobytes()
        for n in (5, 7, 8, 300)
    ]
    assert [
        ids for _, ids in to_sorted_tuples(filtered_df, "doc_id", "ids")
    ] == expected


def test_shards_are_standard_zstd_frames_and_dictionary_reduces_size(
    spark, store, tokenizer
):
    manifest = json.loads((store / "manifest.json").read_text())
    dictionary = (store / f"{manifest['dictionary_sha256']}.dictionary").read_bytes()
    index = to_sorted_tuples(
        read_token_index(spark, str(store)), "shard", "offset", "length", "doc_id"
    )
    assert len({row[0] for row in index}) > 1
    assert [row[3] for row in index] == sorted(row[3] for row in index)

    shard, offset, length, _ = next(row for row in index if row[3] == 100)
    frame = (store / "shards" / shard).read_bytes()[offset : offset + length]
    ids = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(ids, manifest["id_type"]).tolist() == expected_token_ids(
        tokenizer, ROWS[100][1]
    )
    assert length < len(zstandard.ZstdCompressor(write_checksum=True).compress(ids))


@pytest.mark.parametrize(
    ("n_texts", "length", "origin"),
    [(60, 4_000, "trained"), (1, 90_000, "trained"), (2, 9, "2 raw")],
)
def test_trains_dictionary_on_long_texts_or_records_fallback(
    spark, tmp_path, n_texts, length, origin
):
    rows = [(n, random_text(random.Random(n), length)) for n in range(n_texts)]
    write_token_store(create_documents_df(spark, rows), str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    dictionary = next(tmp_path.glob("*.dictionary")).read_bytes()
    assert dictionary and manifest["dictionary_origin"].startswith(origin)
    assert bool(zstandard.ZstdCompressionDict(dictionary).dict_id()) == (
        origin == "trained"
    )


def test_whole_text_mode_matches_default_encoder(encoder):
    whole_text_encoder = Encoder(default_tokenizer_file(), 2, whole_texts=True)
    texts = list(EDGE_CASE_TEXTS[1:])
    assert whole_text_encoder._unmergeable is None and unpacked(
        whole_text_encoder, texts
    ) == unpacked(encoder, texts)


def test_completed_store_is_not_overwritten(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(create_documents_df(spark, []), str(store))


def test_interrupted_write_can_be_retried_and_corruption_is_detected(
    spark, output_dir, stop_at
):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    stop_at("manifest.json")
    with pytest.raises(Exception, match="stopped at"):
        write_token_store(docs_df, output_dir)
    write_token_store(docs_df, output_dir)
    assert to_sorted_tuples(read_token_store(spark, output_dir), "doc_id", "start") == [
        (1, 0),
        (2, 2),
    ]

    # Deliberately corrupt the dictionary.
    next(Path(output_dir).glob("*.dictionary")).write_bytes(b"other")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, output_dir)


def test_empty_input_writes_empty_store(spark, output_dir):
    write_token_store(create_documents_df(spark, []), output_dir)
    assert not to_sorted_tuples(read_token_store(spark, output_dir))
