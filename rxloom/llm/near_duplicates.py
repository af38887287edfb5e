"""Grouping documents whose word shingles mostly agree.

Signatures are cut into bands, and documents with an equal band share a bucket. The result is what
comparing all pairs of every bucket would give, but those pairs are never listed:

1. Documents with equal sets are represented by the first of them.
2. Each member of a bucket is compared with the bucket's first document. That settles a family of
   near copies, however large, with work in proportion to its size.
3. Buckets whose other members still lie in several groups are unsettled. Their documents are
   packed into blocks of bounded size, and blocks that meet in a bucket are compared by matrix
   products, unless both belong to one group already.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.components import find_connected_components, compute_spanning_edges
from rxloom.llm.corpus import stored, select_deduplicated_texts
from rxloom.llm.superminhash import (
    compute_band_keys,
    choose_rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from rxloom.operators.joins import lookup_join
from rxloom.operators.ordering import with_running_total
from rxloom.sources.scratch import materialize

# In a block, a document counts as so many shingles more than it has, which bounds their number.
_DOCUMENT_WEIGHT = 64
_MATRIX_COLUMNS = 4096


@stored
def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    signature_size: int = 192,
    miss_chance: float = 1e-6,
    block_shingles: int = 2**16,
) -> DataFrame:
    """Each ``doc_id`` with its ``n_shingles``, its ``component_id`` and whether it is ``kept``.

    Words lie between white space, with A-Z in lower case. Two documents are linked if their sets
    of shingles share at least ``percent`` of their union, which is checked on the full sets of
    64-bit shingle hashes. The component is the smallest id that links lead to, and that document
    is kept. The bands miss a link right at the threshold with a chance of ``miss_chance`` at most.

    A text with fewer than ``shingle_words`` words has one shingle. A text without words has none
    and is linked with nothing. Odd rows are treated as :mod:`rxloom.llm.corpus` says.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the percentage must be from 1 to 100"
        )
    texts = select_deduplicated_texts(docs)
    rows = choose_rows_per_band(signature_size, percent / 100, miss_chance)
    sketch = partial(
        _compute_sketches, width=shingle_words, size=signature_size, rows=rows
    )
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(texts.mapInArrow(sketch, schema))
    by_set = sketches.filter("n_shingles > 0").groupBy("digest")
    originals = materialize(
        by_set.agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )

    members = materialize(_get_bucket_members(originals))
    pairs = members.selectExpr("node AS source", "first AS target")
    compared = pairs.select(
        F.explode(F.array("source", "target")).alias("doc_id")
    ).distinct()
    # Lists of ids grow with the corpus, so they are hashed by partition and never broadcast.
    candidates = texts.join(compared.hint("shuffle_hash"), "doc_id", "left_semi")
    spell_out = partial(_compute_shingle_batches, width=shingle_words)
    sets = materialize(
        candidates.mapInArrow(spell_out, "node long, size long, set array<long>")
    )

    groups = find_connected_components(
        _verify_candidate_pairs(pairs.distinct(), sets, percent)
    )
    unsettled = materialize(_find_unresolved_members(members, groups))
    if not unsettled.isEmpty():
        further = _find_block_edges(unsettled, sets, percent, block_shingles)
        groups = find_connected_components(further.union(groups))

    represented = lookup_join(sketches, originals.select("digest", "node"), "digest")
    component = F.coalesce("component", "node", "doc_id")
    return lookup_join(represented, groups, "node").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _get_bucket_members(originals: DataFrame) -> DataFrame:
    """Each ``bucket`` with its ``first`` document, once for every other ``node`` in it."""
    entries = originals.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    shared = buckets.filter("n > 1").drop("n")
    return lookup_join(entries, shared, "bucket", "inner").filter("node <> first")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    for end in ("source", "target"):
        described = sets.toDF(end, f"{end}_size", f"{end}_set").hint("merge")
        pairs = lookup_join(pairs, described, end, "inner")
    shared = F.size(F.array_intersect("source_set", "target_set")).cast("long")
    return pairs.filter(
        _is_similar(shared, F.col("source_size") + F.col("target_size"), percent)
    )


def _is_similar(shared, both_sizes, percent: int):
    """Whether the intersection is that percentage of the union; for columns and arrays alike."""
    return (100 + percent) * shared >= percent * both_sizes


def _find_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their ``component`` so far, of buckets that may hold further links."""
    grouped = lookup_join(members, groups, "node")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed = grouped.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    return lookup_join(grouped, mixed, "bucket", "left_semi")


def _find_block_edges(
    unsettled: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Links that join whatever is similar within any unsettled bucket."""
    homes = unsettled.groupBy("node", "component").agg(F.min("first").alias("home"))
    documents = materialize(homes.hint("shuffle_hash").join(sets, "node"))
    weighed = _prune_unmatchable_documents(documents, percent).select(
        "home", "component", "node", (F.col("size") + _DOCUMENT_WEIGHT).alias("weight")
    )
    # In this order the members of a large group fill blocks of their own.
    order = ["home", "component", "node"]
    lined_up = with_running_total(weighed, order, "weight", before="at", overall="all")
    block = F.struct("home", F.floor(F.col("at") / block_shingles).alias("number"))
    placed = materialize(lined_up.select("node", block.alias("block")))

    by_block = documents.join(placed, "node").groupBy("block")
    blocks = by_block.agg(F.collect_list(F.struct("node", "set")).alias("members"))
    pairs = _find_candidate_block_pairs(unsettled.join(placed, "node"))
    for side in ("left", "right"):
        pairs = lookup_join(pairs, blocks.toDF(side, f"{side}_members"), side, "inner")
    tiles = pairs.select("left_members", "right_members")
    return tiles.mapInArrow(
        partial(_compare_blocks, percent=percent), "source long, target long"
    )


def _prune_unmatchable_documents(documents: DataFrame, percent: int) -> DataFrame:
    """Leave out the documents that have too many shingles to themselves to be similar to any.

    This empties the buckets that are crowded only because many texts share some boilerplate.
    """
    held = documents.select("node", F.explode("set").alias("shingle")).groupBy(
        "shingle"
    )
    private = held.agg(F.min("node").alias("node"), F.count("*").alias("n")).filter(
        "n = 1"
    )
    counted = documents.drop("set").join(
        private.groupBy("node").count(), "node", "left"
    )
    return counted.filter(
        100 * (F.col("size") - F.zeroifnull("count")) >= percent * F.col("size")
    )


def _find_candidate_block_pairs(members: DataFrame) -> DataFrame:
    """The blocks ``left`` and ``right``, maybe one, that bring different groups into a bucket."""
    present = members.groupBy("bucket", "block").agg(
        F.min("component"), F.max("component")
    )
    present = present.toDF("bucket", "block", "low", "high")
    present = present.selectExpr(
        "bucket", "block", "if(low = high, low, NULL) AS group"
    )
    # Every pair has a block outside the bucket's largest group, so only those look for partners.
    sizes = present.filter("group IS NOT NULL").groupBy("bucket", "group").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("main")
    )
    outsiders = lookup_join(present, largest, "bucket").filter(
        "(group = main) IS NOT TRUE"
    )
    partners = outsiders.selectExpr("bucket", "block AS other", "group AS other_group")
    pairs = lookup_join(present, partners, "bucket", "inner")
    pairs = pairs.filter("(group = other_group) IS NOT TRUE")
    ends = ("least(block, other) AS left", "greatest(block, other) AS right")
    return pairs.selectExpr(*ends).distinct()


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, size: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        sets = build_shingle_sets(chunk["text"], width)
        digests = map(xxhash.xxh3_128_digest, np.split(sets.hashes, sets.bounds[1:-1]))
        keys = compute_band_keys(compute_signatures(sets, size), rows)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(sets.bounds),
                "digest": pa.array(digests, pa.binary()),
                "buckets": arrays.unflatten_lists(
                    keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        hashes, bounds = build_shingle_sets(chunk["text"], width)
        sets = arrays.unflatten_lists(hashes.view(np.int64), bounds)
        yield pa.record_batch(
            {"node": chunk["doc_id"], "size": np.diff(bounds), "set": sets}
        )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, a spanning forest of the links between their documents."""
    for batch in batches:
        for left, right in zip(*batch.columns):
            left_ids, left_sets = left.values.flatten()
            right_ids, right_sets = right.values.flatten()
            sizes = [
                np.array(sets.value_lengths(), np.int64)
                for sets in (left_sets, right_sets)
            ]
            shared = _intersection_sizes(left_sets, right_sets)
            rows, columns = np.nonzero(
                _is_similar(shared, np.add.outer(*sizes), percent)
            )
            links = compute_spanning_edges(
                left_ids.to_numpy()[rows], right_ids.to_numpy()[columns]
            )
            yield pa.record_batch(list(links), names=["source", "target"])


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How many shingles each left set shares with each right set."""
    sides = [arrays.flatten_lists(sets) for sets in (left, right)]
    common = np.intersect1d(
        *(arrays.distinct(hashes) for hashes, _ in sides), assume_unique=True
    )
    cells = [
        (
            arrays.bounds_to_segment_ids(ends),
            arrays.lookup_sorted_indices(common, hashes),
        )
        for hashes, ends in sides
    ]
    shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(common) - start)
        holds = [np.zeros((len(sets), width), np.float32) for sets in (left, right)]
        for matrix, (rows, columns) in zip(holds, cells):
            inside = (columns >= start) & (columns < start + width)
            matrix[rows[inside], columns[inside] - start] = 1
        shared += (holds[0] @ holds[1].T).astype(np.int64)
    return shared
