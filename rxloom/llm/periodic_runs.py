"""Detect and collapse consecutively repeated word sequences.

Degenerate model output and broken templates can repeat a word, a sentence or a whole page. A run is
a maximal span in which words one period apart are equal. :mod:`rxloom.llm.synchronizing` finds the
runs for all periods. Documents are processed independently, so no text is shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxloom.llm import arrays
from rxloom.llm.corpus import select_deduplicated_texts
from rxloom.llm.synchronizing import MIN_REPEATS, find_runs
from rxloom.llm.words import NON_WHITESPACE, find_word_spans

_OUTPUT_SCHEMA = """
    doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_dropped long, text string
"""
_WHITESPACE_BYTES = bytes(byte for byte in range(256) if not NON_WHITESPACE[byte])


def collapse_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    *,
    keep_spacing: bool = True,
) -> DataFrame:
    """Return each document's ``runs`` and its ``text`` with each run collapsed to its first period.

    Words are split on ASCII whitespace and compared without normalization. A run must be at least
    ``min_words`` words long and at least ``min_repeats`` times its smallest period. Runs may overlap
    and nest. Each has a zero-based word offset ``start``, a ``length`` and a ``period``, and they
    are sorted by start and period. ``n_words`` is the original word count, and ``n_dropped`` counts
    the removed words: those in any run after its first period.

    Each dropped word is removed with its preceding whitespace, so a text with no runs is unchanged.
    If ``keep_spacing`` is false, the remaining words are joined by single spaces instead. A text
    with no words has no runs. See :mod:`rxloom.llm.corpus` for how invalid and duplicate rows are
    handled.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"a run needs {MIN_REPEATS} repeats at least, not {min_repeats}"
        )
    collapse = partial(_collapse_batches, min_words, min_repeats, keep_spacing)
    return select_deduplicated_texts(docs).mapInArrow(collapse, _OUTPUT_SCHEMA)


def _collapse_batches(
    min_words: int,
    min_repeats: int,
    keep_spacing: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, arrays.CHUNK_BYTES // 4):
        data, byte_bounds = arrays.flatten_bytes(chunk["text"])
        offsets, lengths = find_word_spans(data, byte_bounds, NON_WHITESPACE)
        word_bounds = np.searchsorted(offsets, byte_bounds)
        words = arrays.unflatten_bytes(
            data.translate(None, _WHITESPACE_BYTES), arrays.lengths_to_bounds(lengths)
        )

        runs = find_runs(words.dictionary_encode().indices.to_numpy(), word_bounds)
        meets_min_length = runs[:, 1] - runs[:, 0] >= np.maximum(
            min_words, min_repeats * runs[:, 2]
        )
        starts, stops, periods = runs[meets_min_length].T
        is_dropped = arrays.range_coverage_mask(starts + periods, stops, len(words))
        cumulative_dropped = arrays.lengths_to_bounds(is_dropped)[word_bounds]

        if keep_spacing:
            texts = _remove_words(
                data, byte_bounds, offsets + lengths, np.flatnonzero(is_dropped)
            )
        else:
            retained_words = arrays.unflatten_lists(
                words.filter(~is_dropped), word_bounds - cumulative_dropped
            )
            texts = pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary()))
        run_bounds = np.searchsorted(starts, word_bounds)
        fields = [
            starts - word_bounds[arrays.bounds_to_segment_ids(run_bounds)],
            stops - starts,
            periods,
        ]
        run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(word_bounds),
                "runs": arrays.unflatten_lists(run_structs, run_bounds),
                "n_dropped": np.diff(cumulative_dropped),
                "text": texts.cast(pa.binary()).view(pa.string()),
            }
        )


def _remove_words(
    data: bytes, bounds: np.ndarray, word_ends: np.ndarray, drop_indices: np.ndarray
) -> pa.Array:
    """Remove the given words and their preceding whitespace. A text's first word can't be removed."""
    keep_mask = ~arrays.range_coverage_mask(
        word_ends[drop_indices - 1], word_ends[drop_indices], len(data)
    )
    retained_bytes = np.frombuffer(data, np.uint8)[keep_mask].tobytes()
    return arrays.unflatten_bytes(
        retained_bytes, arrays.lengths_to_bounds(keep_mask)[bounds]
    )
