import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxloom.llm import arrays, words
from tests.llm import support

TEXTS = st.lists(
    st.one_of(st.sampled_from(support.EDGE_CASE_TEXTS), st.text()), min_size=1
)


@pytest.mark.parametrize(
    ("classes", "pattern"),
    [
        (words.ALPHANUMERIC, support.ALPHANUMERIC),
        (words.NON_WHITESPACE, support.BETWEEN_SPACES),
    ],
    ids=["alphanumeric", "between spaces"],
)
@given(texts=TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_tokenizer(classes, pattern, texts):
    tokenized = words.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], classes
    )
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert actual == [support.tokenize(text, pattern) for text in texts]


def test_split_batches_preserves_whole_texts_in_order():
    texts = ["a" * size for size in (10, 5_000, 0, 300, 300, 300)] + [None]
    batch = pa.record_batch({"text": texts})
    chunks = list(arrays.split_batches([batch[:0], batch], limit=500))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks) > 2 and all(map(len, chunks))
