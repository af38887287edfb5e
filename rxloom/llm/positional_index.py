"""Build a positional inverted index of a corpus and run phrase and proximity queries against it.

The index is partitioned by document. Each segment covers a few megabytes of complete texts and has
one posting list per term, holding the term's word positions within the segment. This bounds the
posting list of even the most frequent term, avoids a shuffle during indexing, and lets segments be
searched independently.

The index is stored as a single Parquet table with one row per segment and term. Each segment also
has a directory row with a null term, which lists its document IDs and their start positions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.corpus import stored, select_deduplicated_texts
from rxloom.llm.words import ALPHANUMERIC, split_words
from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.sources.scratch import materialize

INDEX_SCHEMA = (
    "segment long, term string, frequency int, places binary, doc_ids array<long>"
)

_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATES_PER_BATCH = 2**19
_MATCH_SCHEMA = pa.schema(
    {"phrase": "string", "doc_id": "int64", "start": "int64", "stop": "int64"}
)


def build_index_rows(docs: DataFrame, segment_bytes: int = 2**22) -> DataFrame:
    """Build the index rows for ``docs``, to be persisted once and queried repeatedly.

    Terms are alphanumeric sequences with A-Z lowercased; all non-ASCII characters count as
    letters. See :mod:`rxloom.llm.corpus` for how invalid and duplicate rows are handled.
    """
    return select_deduplicated_texts(docs).mapInArrow(
        partial(_build_segments, size=segment_bytes), INDEX_SCHEMA
    )


def get_word_counts(index: DataFrame) -> DataFrame:
    """Return the word count (``n_words``) of every indexed ``doc_id``."""

    def decode_word_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, doc_bounds in zip(*batch.columns):
                counts = np.diff(
                    np.frombuffer(doc_bounds.as_py(), _POSITION_DTYPE)
                ).astype(np.int64)
                yield pa.record_batch({"doc_id": doc_ids.values, "n_words": counts})

    directories = index.filter("term IS NULL").select("doc_ids", "places")
    return directories.mapInArrow(decode_word_counts, "doc_id long, n_words long")


@stored
def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of each ``phrase``, given as terms separated by single spaces.

    A match is a minimal span containing the terms in order, with at most ``slop`` other words
    between them. Each row has the ``phrase``, the ``doc_id`` and the zero-based word range from
    ``start`` to ``stop`` (exclusive). Null and empty phrases match nothing, and repeated phrases
    are deduplicated.

    Each phrase is routed only to segments that contain its rarest term. That term's positions are
    then intersected with the other terms' posting lists, rarest first, each shifted by its offset.
    """
    if slop < 0:
        raise ValueError(f"the slop can't be negative: {slop}")
    phrases = phrases.select("phrase").distinct()
    terms = phrases.select(
        "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
    )
    terms = materialize(terms)
    distinct_terms = broadcast_if_small(terms.select("term").distinct())
    postings = index.join(distinct_terms, "term", "left_semi")
    segment_terms = materialize(postings.select("segment", "term", "frequency"))

    frequencies = segment_terms.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    # A term missing from the corpus sorts first, so its phrase is not routed to any segment.
    by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "offset", "term")))
    plans = (
        lookup_join(terms, frequencies, "term")
        .groupBy("phrase")
        .agg(by_frequency.alias("plan"))
    )
    plans = plans.selectExpr("phrase", "plan.offset AS offsets", "plan[0].term AS term")
    queries = lookup_join(
        segment_terms.select("segment", "term"), plans, "term", "inner"
    ).drop("term")

    index_rows = postings.unionByName(index.filter("term IS NULL")).drop("frequency")
    by_segment = index_rows.groupBy("segment").cogroup(queries.groupBy("segment"))
    schema = "phrase string, doc_id long, start long, stop long"
    return by_segment.applyInArrow(
        lambda left, right: _search_segment(left, right, slop), schema
    )


def _build_segments(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, size):
        words = split_words(chunk["text"], ALPHANUMERIC)
        posting_keys = np.sort(
            words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
        )
        positions = np.concatenate([words.bounds, posting_keys]).astype(_POSITION_DTYPE)
        lengths = np.append(len(words.bounds), np.bincount(words.ids))
        postings = arrays.unflatten_bytes(
            positions.tobytes(),
            arrays.lengths_to_bounds(lengths) * _POSITION_DTYPE.itemsize,
        )
        terms = words.vocabulary.cast(pa.binary()).view(pa.string())
        doc_id_bounds = np.append(0, np.full(len(lengths), len(chunk)))
        yield pa.record_batch(
            {
                "segment": pa.repeat(chunk["doc_id"][0], len(lengths)),
                "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms]),
                "frequency": lengths.astype(np.int32),
                "places": postings.cast(pa.binary()),
                "doc_ids": arrays.unflatten_lists(chunk["doc_id"], doc_id_bounds),
            }
        )


class _Postings:
    """A subset of one segment's posting lists, encoded as sorted (term ID, position) keys."""

    _FAR = 2**33

    def __init__(self, lists: pa.Array):
        data, bounds = arrays.flatten_bytes(lists)
        self.bounds = bounds // _POSITION_DTYPE.itemsize
        self.places = np.frombuffer(data, _POSITION_DTYPE).astype(np.int64)
        keys = arrays.bounds_to_segment_ids(self.bounds) * self._FAR + self.places
        self._keys = np.concatenate(
            [[-self._FAR], keys, [(len(lists) + 1) * self._FAR]]
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is out of range, past the end of the segment.
        """
        base_keys = term_ids * self._FAR
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )

    def last_up_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one.

        If there is none, the result is out of range, before the start of the segment.
        """
        base_keys = term_ids * self._FAR
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions, "right") - 1]
            - base_keys
        )


def _search_segment(lists: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    if not len(queries):
        return _MATCH_SCHEMA.empty_table()
    directory = lists.filter(lists["term"].is_null())
    doc_bounds = np.frombuffer(directory["places"][0].as_py(), _POSITION_DTYPE).astype(
        np.int64
    )
    lists = lists.filter(lists["term"].is_valid())
    postings = _Postings(lists["places"].combine_chunks())
    phrases = queries["phrase"].combine_chunks()
    term_ids = pc.index_in(pc.split_pattern(phrases, " ").flatten(), lists["term"])
    term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)
    offsets, bounds = arrays.flatten_lists(queries["offsets"])
    has_all_terms = np.minimum.reduceat(term_ids, bounds[:-1]) >= 0

    matches = [_MATCH_SCHEMA.empty_table()]
    for length in np.unique(np.diff(bounds)[has_all_terms]):
        rows = np.flatnonzero(has_all_terms & (np.diff(bounds) == length))
        term_indices = bounds[rows, None] + np.arange(length)
        candidate_counts = np.diff(postings.bounds)[
            term_ids[bounds[rows] + offsets[bounds[rows]]]
        ]
        for batch_slice in arrays.slice_by_size(
            candidate_counts, _CANDIDATES_PER_BATCH
        ):
            batch_indices = term_indices[batch_slice]
            match_rows, first, last = _intersect_postings(
                postings, term_ids[batch_indices], offsets[batch_indices], slop
            )
            doc_indices = np.searchsorted(doc_bounds, first, "right") - 1
            columns = [
                phrases.take(rows[batch_slice][match_rows]),
                directory["doc_ids"][0].values.take(doc_indices),
                first - doc_bounds[doc_indices],
                last + 1 - doc_bounds[doc_indices],
            ]
            matches.append(
                pa.table(columns, _MATCH_SCHEMA).filter(
                    last < doc_bounds[doc_indices + 1]
                )
            )
    return pa.concat_tables(matches)


def _intersect_postings(
    postings: _Postings,
    term_ids: np.ndarray,
    offsets_by_frequency: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match phrases of equal length, returning each match's row, first position and last position."""
    rows = np.arange(len(term_ids))
    rarest_terms = term_ids[rows, offsets_by_frequency[:, 0]]
    counts = np.diff(postings.bounds)[rarest_terms]
    rows = np.repeat(rows, counts)
    starts = (
        postings.places[arrays.concat_ranges(postings.bounds[rarest_terms], counts)]
        - offsets_by_frequency[rows, 0]
    )
    for offsets in offsets_by_frequency.T[1:]:
        expected = starts + offsets[rows]
        within_slop = (
            postings.first_from(term_ids[rows, offsets[rows]], expected - slop)
            <= expected + slop
        )
        rows, starts = rows[within_slop], starts[within_slop]
    if not slop:
        return rows, starts, starts + term_ids.shape[1] - 1

    # A match may start up to ``slop`` words earlier. From each candidate start, advance greedily to
    # each term's next position, then scan backward for the latest start that reaches the same end.
    start_keys = arrays.distinct(
        rows[:, None] << 32 | (starts[:, None] - np.arange(slop + 1)).clip(0)
    )
    rows, last = start_keys >> 32, start_keys % 2**32 - 1
    limit = last + term_ids.shape[1] + slop
    for column in term_ids.T:
        last = postings.first_from(column[rows], last + 1)
        rows, last, limit = (values[last <= limit] for values in (rows, last, limit))
    end_keys = arrays.distinct(rows << 32 | last)
    rows, last = end_keys >> 32, end_keys % 2**32
    first = last + 1
    for column in term_ids.T[::-1]:
        first = postings.last_up_to(column[rows], first - 1)
    return rows, first, last
