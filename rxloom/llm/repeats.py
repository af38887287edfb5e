"""Exact substring deduplication: remove every long byte sequence that repeats in the corpus.

A window is a sequence of ``length`` bytes. Suffix sorting makes identical windows adjacent, but a
single transform of the whole corpus would have to be built on one machine. The corpus is
therefore partitioned into batches that can be sorted independently:

1. Assign each window an anchor (minimizer), the minimum hash of its shorter substrings. Identical
   windows have the same anchor. Adjacent windows with the same anchor form a fragment of a few
   hundred bytes.
2. Drop fragments whose anchor is unique, since they contain no repeats, and deduplicate the rest.
3. Group the fragments by anchor. Each task processes many groups at a time, trims content that
   is unique within them, and builds the Burrows-Wheeler transform (BWT) and longest common
   prefixes of the remainder, column by column (:mod:`rxloom.llm.bwt`).
4. Split oversized groups again with longer anchors. Once the anchor covers the whole window, no
   skewed groups remain.

Anchors only select the candidates to compare, so the result is exact.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.bwt import build_transform, compute_repeat_lengths
from rxloom.llm.corpus import merge_spans, stored, select_deduplicated_texts
from rxloom.llm.task_files import open_folder
from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.sources.scratch import keeping_only_result, materialize, create_work_folder

# Batch sizes for trimming fragments and building the BWT. Even a small BWT needs hundreds of
# files, so trimmed output is buffered until it fills a batch.
COLLECTION_BYTES = 2**21
TRANSFORM_BYTES = 2**22

# Number of windows hashed at a time, chosen to keep the hashes in the CPU cache.
_TILE_SIZE = 2**18
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, length: int = 200, max_group: int = 2_000
) -> DataFrame:
    """Remove the byte spans found by :func:`find_repeated_spans` from each document.

    Each row contains ``doc_id``, the original UTF-8 size (``n_bytes``), the sorted ``removed``
    spans, the remaining bytes (``kept``), and those bytes decoded as ``text``, with partially
    removed characters replaced by U+FFFD. See :mod:`rxloom.llm.corpus` for how irregular rows are
    handled.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    texts = select_deduplicated_texts(docs)
    spans = (
        _find_merged_repeat_spans(texts, length, max_group)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    texts_with_spans = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    texts_with_spans = texts_with_spans.selectExpr(
        "doc_id",
        "binary(text) AS text",
        "bigint(octet_length(text)) AS n_bytes",
        "coalesce(spans, array()) AS removed",
    )
    gaps_expr = """zip_with(
        array_prepend(removed.stop, 0L), array_append(removed.start, n_bytes),
        (start, stop) -> string(substring(bytes, int(start + 1), int(stop - start))))"""
    remaining_expr = _bind_text_as_bytes(f"binary(array_join({gaps_expr}, ''))")
    cleaned = texts_with_spans.selectExpr(
        "doc_id", "n_bytes", "removed", f"{remaining_expr} AS kept"
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def find_repeated_spans(
    docs: DataFrame, length: int = 200, max_group: int = 2_000
) -> DataFrame:
    """Find the maximal byte spans covered by windows that occur more than once.

    Occurrences may be in the same document and may overlap, but windows never cross document
    boundaries. All occurrences are reported, including the first. Each row contains ``doc_id``
    and the UTF-8 byte offsets ``start`` and ``stop``. Groups with more than ``max_group``
    fragments are split again, which does not affect the result.
    """
    return _find_merged_repeat_spans(select_deduplicated_texts(docs), length, max_group)


@stored
def _find_merged_repeat_spans(
    texts: DataFrame, length: int, max_group: int
) -> DataFrame:
    if length < 1:
        raise ValueError(f"the length must be positive, not {length}")
    anchor_lengths = sorted({length // 3 or 1, length - isqrt(length) or 1, length})
    texts = texts.selectExpr("doc_id AS id", "binary(text) AS text")
    spans = _find_raw_repeat_spans(texts, length, anchor_lengths, max_group)
    return merge_spans(spans.withColumnRenamed("id", "doc_id"))


def _find_raw_repeat_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], max_group: int
) -> DataFrame:
    """Find repeated spans in binary texts, keyed by ``id``. The spans may overlap."""
    anchor_length, *remaining_lengths = anchor_lengths
    fragments = _find_candidate_fragments(texts, length, anchor_length)
    variants = materialize(
        fragments.groupBy("anchor", "variant", "size", "text").count()
    )
    candidates = variants.selectExpr("variant AS id", "text", "anchor", "count")
    spans = variants.filter("count > 1").selectExpr(
        "variant AS id", "0L AS start", "size AS stop"
    )

    skewed_anchors = (
        variants.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_group)
        .drop("count")
    )
    if (
        remaining_lengths
        and not (skewed_anchors := broadcast_if_small(skewed_anchors)).isEmpty()
    ):
        to_split = materialize(
            lookup_join(candidates, skewed_anchors, "anchor", "left_semi")
        )
        spans = spans.union(
            _find_raw_repeat_spans(
                to_split.select("id", "text"), length, remaining_lengths, max_group
            )
        )
        candidates = lookup_join(candidates, skewed_anchors, "anchor", "left_anti")

    find_spans = partial(
        _find_spans_by_suffix_sort,
        length=length,
        folder=create_work_folder(texts.sparkSession).uri(),
    )
    partitioned = candidates.repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.union(
        partitioned.mapInArrow(find_spans, "id binary, start long, stop long")
    )
    spans = spans.withColumnRenamed("id", "variant")
    fragment_spans = lookup_join(
        fragments.select("id", "offset", "variant"), spans, "variant", "inner"
    )
    return fragment_spans.selectExpr(
        "id", "offset + start AS start", "offset + stop AS stop"
    )


@keeping_only_result
def _find_candidate_fragments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return fragments whose anchor occurs more than once, with their bytes and content hash."""
    fragment_ranges = _find_candidate_cuts(texts, length, anchor_length)
    fragments_expr = _bind_text_as_bytes("""transform(cuts, cut -> named_struct(
        'anchor', cut.anchor, 'offset', cut.offset, 'size', cut.size,
        'text', substring(bytes, int(cut.offset + 1), int(cut.size))))""")
    fragments = texts.join(fragment_ranges.hint("merge"), "id").selectExpr(
        "id", f"inline({fragments_expr})"
    )
    return fragments.withColumn(
        "variant", F.expr("substring(unhex(sha2(text, 256)), 1, 16)")
    )


def _find_candidate_cuts(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    schema = f"id {texts.dtypes[0][1]}, anchor long, offset long, size long, occurrences long"
    split_texts = partial(
        _split_into_fragments, length=length, anchor_length=anchor_length
    )
    fragment_ranges = materialize(texts.mapInArrow(split_texts, schema))
    repeated_anchors = (
        fragment_ranges.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .filter("n > 1")
    )
    candidates = lookup_join(
        fragment_ranges, repeated_anchors, "anchor", "left_semi"
    ).groupBy("id")
    return candidates.agg(
        F.collect_list(F.struct("anchor", "offset", "size")).alias("cuts")
    )


def _bind_text_as_bytes(expression: str) -> str:
    """Bind ``text`` to ``bytes`` in a SQL expression so Spark doesn't copy it on each reference."""
    return f"transform(array(text), bytes -> {expression})[0]"


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's byte range and its anchor's occurrence count in its run of windows."""
    powers = np.cumprod(np.full(_TILE_SIZE + length, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(_TILE_SIZE + length, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    inverse_powers *= powers[length]
    hashes_per_window = length - anchor_length + 1
    for chunk in arrays.split_batches(batches, _TILE_SIZE // 2):
        data, bounds = arrays.flatten_bytes(chunk["text"])
        for tile_start in range(0, len(data) - length + 1, _TILE_SIZE):
            tile = np.frombuffer(
                data[tile_start : tile_start + _TILE_SIZE + length - 1], np.uint8
            )
            prefix_sums = np.zeros(len(tile) + 1, np.uint64)
            np.cumsum(tile * powers[: len(tile)], out=prefix_sums[1:])
            hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
            hashes *= inverse_powers[: len(hashes)]
            min_positions = _find_window_minimizers(hashes, hashes_per_window)

            # Find runs of windows that lie within one text and share an anchor position.
            edges = np.concatenate([bounds, bounds - length + 1]) - tile_start
            edges = np.union1d(
                arrays.find_run_starts(min_positions), edges.clip(0, len(min_positions))
            )
            starts = edges[:-1] + tile_start
            window_counts = np.diff(edges)
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts + length <= bounds[row_indices + 1]
            starts = starts[in_bounds]
            window_counts = window_counts[in_bounds]
            row_indices = row_indices[in_bounds]
            anchors = hashes[min_positions[starts - tile_start]].view(np.int64)

            # In periodic text, consecutive runs share an anchor. Merge them and split evenly.
            run_starts = arrays.find_run_starts(row_indices, anchors)
            window_counts = np.add.reduceat(window_counts, run_starts)
            fragment_counts = -(-window_counts // hashes_per_window)
            run_ids = np.repeat(np.arange(len(run_starts)), fragment_counts)
            offsets_in_run = (
                arrays.concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
                * hashes_per_window
            )
            first_indices = run_starts[run_ids]
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(row_indices[first_indices]),
                    "anchor": anchors[first_indices],
                    "offset": starts[first_indices]
                    - bounds[row_indices[first_indices]]
                    + offsets_in_run,
                    "size": np.minimum(
                        window_counts[run_ids] - offsets_in_run, hashes_per_window
                    )
                    + length
                    - 1,
                    "occurrences": np.diff(run_starts, append=len(starts))[run_ids],
                }
            )


def _find_window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimum's index per window of ``width`` hashes, by upper 32 bits."""
    keys = hashes & np.uint64(2**64 - 2**32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    return arrays.sliding_minimum(keys, width).astype(np.uint32)


def _find_spans_by_suffix_sort(
    batches: Iterable[pa.RecordBatch], length: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each fragment whose windows occur elsewhere in its anchor group."""
    for batch in arrays.coalesce_batches(
        _trim_fragments(batches, length), TRANSFORM_BYTES
    ):
        strings = batch["text"]
        anchors = batch["anchor"].to_numpy()
        bounds = arrays.lengths_to_bounds(pc.binary_length(strings).to_numpy())
        starts = np.flatnonzero(
            _compute_group_repeat_lengths(strings, anchors, length, folder) >= length
        )
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        run_starts = arrays.find_run_starts(
            row_indices, starts - np.arange(len(starts))
        )
        span_starts = (
            starts[run_starts]
            + (batch["offset"].to_numpy() - bounds[:-1])[row_indices[run_starts]]
        )
        span_stops = span_starts + np.diff(run_starts, append=len(starts)) + length - 1
        ids = batch["id"].take(row_indices[run_starts])
        yield pa.record_batch({"id": ids, "start": span_starts, "stop": span_stops})


def _trim_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate substrings for suffix sorting, each with its ``offset`` in its fragment."""
    for batch in _rebatch_by_anchor(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        anchors = np.repeat(batch["anchor"].to_numpy(), np.diff(bounds))
        starts, sizes = _find_candidate_ranges(data, bounds, anchors, length)
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        strings = [data[start : start + size] for start, size in zip(starts, sizes)]
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "anchor": anchors[starts],
                "offset": starts - bounds[row_indices],
                "text": pa.array(strings, pa.binary()),
            }
        )


def _find_candidate_ranges(
    data: bytes, bounds: np.ndarray, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each fragment range that could contain a repeated window.

    Sorting is quadratic in string length, so fragments are first split at every 8-byte n-gram
    that is unique within its group.
    """
    width = min(length, 8)
    ngrams = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)) & np.uint64(
        256**width - 1
    )
    keys = (ngrams ^ anchors.view(np.uint64)) * np.uint64(_HASH_BASE) & np.uint64(
        2**64 - 2**32
    )
    keys = np.sort(keys | np.arange(len(data), dtype=np.uint64))
    duplicates = np.flatnonzero(keys[1:] ^ keys[:-1] < 2**32)
    is_shared = np.zeros(len(data), bool)
    is_shared[keys[duplicates].astype(np.uint32)] = is_shared[
        keys[duplicates + 1].astype(np.uint32)
    ] = True

    edges = np.union1d(arrays.find_run_starts(is_shared), bounds)
    starts = edges[:-1]
    fragment_ends = bounds[np.searchsorted(bounds, edges[1:])]
    sizes = np.minimum(edges[1:] + width - 1, fragment_ends) - starts
    is_candidate = is_shared[starts] & (sizes >= length)
    return starts[is_candidate], sizes[is_candidate]


def _compute_group_repeat_lengths(
    strings: pa.Array, anchors: np.ndarray, length: int, folder: str
) -> np.ndarray:
    """For each byte position, return the length of the longest match elsewhere in its group.

    Trimming creates new duplicates, so strings are deduplicated again before building the BWT.
    """
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    has_duplicate = np.bincount(codes) > 1
    starts = arrays.lengths_to_bounds(sizes)
    repeat_lengths = -arrays.concat_ranges(-sizes, sizes) * np.repeat(
        has_duplicate, sizes
    )

    unresolved_codes = arrays.distinct(
        codes[np.isin(anchors, anchors[~has_duplicate[codes]])]
    )
    data, bounds = arrays.flatten_bytes(encoded.dictionary.take(unresolved_codes))
    transform = build_transform(data, bounds, length, open_folder(folder))
    positions = arrays.concat_ranges(starts[unresolved_codes], sizes[unresolved_codes])
    repeat_lengths[positions] = np.maximum(
        repeat_lengths[positions], compute_repeat_lengths(transform, bounds)
    )
    return repeat_lengths[arrays.concat_ranges(starts[codes], sizes[codes])]


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments without splitting anchor groups. The input must be sorted by anchor."""
    buffer = []
    for batch in arrays.split_batches(batches):
        rows = pa.concat_batches([*buffer, batch])
        buffer = [rows]
        last_group_start = arrays.find_run_starts(rows["anchor"].to_numpy())[-1]
        if (
            last_group_start
            and pc.sum(pc.binary_length(rows["text"])).as_py() >= COLLECTION_BYTES
        ):
            yield _filter_unresolved_groups(rows[:last_group_start])
            buffer = [rows[last_group_start:]]
    yield from map(_filter_unresolved_groups, buffer)


def _filter_unresolved_groups(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop groups in which every fragment has a duplicate, as sorting would find no new repeats."""
    unresolved_anchors = rows["anchor"].filter(pc.equal(rows["count"], 1))
    return rows.filter(pc.is_in(rows["anchor"], unresolved_anchors))
