"""Streaming checksums for id lists that may not fit in memory."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids that differ only in this many low bits are serialized in the same chunk.
_PIECE_BITS = 12
_GROUPS_PER_BATCH = 10_000


def compute_id_list_digests(
    rows: DataFrame, key_column: str, id_column: str
) -> DataFrame:
    """Compute the ``sha256`` of the sorted, distinct, comma-separated ids for each binary key.

    Large groups are sorted and serialized across tasks in chunks of bounded size. SHA-256 can't
    be parallelized, so a group's chunks are then streamed through one hasher, batch by batch.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_set(id_column)).cast("array<string>"), ","
    )
    chunk_id = F.shiftright(id_column, _PIECE_BITS).alias("piece")
    chunks = rows.groupBy(F.col(key_column).alias("key"), chunk_id).agg(
        ids_csv.alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("key").sortWithinPartitions("key", "piece").drop("piece")
    )
    return sorted_chunks.mapInArrow(_hash_pieces, "key binary, sha256 string").toDF(
        key_column, "sha256"
    )


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(key_chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, ids) in enumerate(key_chunks):
            hasher.update(f"{',' if i else ''}{ids}".encode())
        return hasher.hexdigest()

    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        {"key": key, "sha256": compute_digest(group)}
        for key, group in groupby(chunks, itemgetter(0))
    )
    while output_rows := list(islice(digests, _GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)
