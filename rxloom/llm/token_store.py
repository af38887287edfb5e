"""Store token ids in compressed shard files with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all share
one dictionary, trained on the token ids of sampled documents. A store has this directory layout::

    manifest.json               id dtype, end token id, dictionary hash and origin, index name
    <sha256>.dictionary         the shared compression dictionary
    shards/<n>-<unique>.zst     frames of little-endian ids, in ascending order of doc_id
    index-<unique>/             Parquet: doc_id, start, n_tokens, shard, offset, length

Each task attempt writes its own file, and only the attempt that Spark commits is indexed. The
manifest is written last, so neither a lost executor nor a killed job can corrupt a store.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.corpus import select_texts_with_id, lean, sample_by_id
from rxloom.llm.encoding import Encoder, default_tokenizer_file
from rxloom.llm.task_files import open_folder
from rxloom.operators.ordering import with_running_total
from rxloom.sources.files import SharedPath
from rxloom.sources.scratch import dropping_work_tables, materialize

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, length long"
)

# Tokens per dictionary training sample, roughly the length of a short document.
SLICE_TOKENS = 512

_BYTES_PER_WRITE = 2**25
_TOKENS_PER_READ = 2**20


@lean
@dropping_work_tables()
def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 2,
    dictionary_bytes: int = 2**16,
    dictionary_documents: int = 2_000,
    dictionary_slices: int = 4_000,
    level: int = 3,
    whole_texts: bool = False,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a new store at ``path``.

    ``tokenizer_file`` is a definition for the tokenizers library and defaults to
    :func:`default_tokenizer_file`. With ``whole_texts``, texts are passed to the library unsplit,
    which is slower but produces the same ids. ``spark.sql.shuffle.partitions`` limits the number of
    shards. Raises ``FileExistsError`` if ``path`` already contains a store.

    The dictionary is trained on at most ``dictionary_slices`` slices, drawn from all the ids of
    ``dictionary_documents`` sampled documents of any length. If there are too few to train on, the
    raw samples are used as the dictionary, as recorded in the manifest's ``dictionary_origin``.

    Each row becomes a record, so documents repeated by a data mix are not deduplicated. Null texts
    are treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a null ``doc_id`` are
    dropped, other columns are ignored, and empty input produces an empty store.
    """
    root = SharedPath(docs.sparkSession, path)
    if (root / "manifest.json").exists():
        raise FileExistsError(f"{root} already holds a token store")
    encoder = Encoder(tokenizer_file or default_tokenizer_file(), end_id, whole_texts)
    texts = select_texts_with_id(docs).withColumn("text", F.make_valid_utf8("text"))

    samples = _sample_slices(texts, encoder, dictionary_documents, dictionary_slices)
    dictionary, origin = _train_dictionary(samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    (root / "shards").make_folder()
    with open_folder(root.uri()).open_output_stream(f"{digest}.dictionary") as sink:
        sink.write(dictionary)

    # Use the source partition id as the last sort key to spread heavy duplicates across tasks.
    keyed = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = keyed.orderBy("doc_id", "content", "origin").select("doc_id", "text")
    write_partition = partial(_write_shard, root.uri(), encoder, dictionary, level)
    schema = "doc_id long, n_tokens long, shard string, offset long, length long"
    records = materialize(sorted_texts.mapInArrow(write_partition, schema))
    sort_keys = ["doc_id", "shard", "offset"]
    index = with_running_total(
        records, sort_keys, "n_tokens", before="start", overall="all"
    )
    index_name = f"index-{uuid4().hex}"
    index.select("doc_id", "start", *records.columns[1:]).write.parquet(
        f"{root}/{index_name}"
    )
    (root / "manifest.json").create_json(
        {
            "id_type": encoder.id_type.str,
            "end_id": end_id,
            "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
            "dictionary_sha256": digest,
            "dictionary_origin": origin,
            "index": index_name,
        }
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's index. ``start`` is the total token count of all preceding records."""
    manifest = (SharedPath(spark, path) / "manifest.json").read_json()
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/{manifest['index']}")


def read_token_store(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the records matching ``where``.

    The predicate is pushed down to the index, so only matching frames are read. ``ids`` is an
    array or, with ``packed``, a binary column of little-endian unsigned 32-bit integers. A checksum
    mismatch in the dictionary or a frame raises an error.
    """
    root = SharedPath(spark, path)
    manifest = (root / "manifest.json").read_json()
    digest = manifest["dictionary_sha256"]
    with open_folder(root.uri()).open_input_stream(f"{digest}.dictionary") as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(
            f"the dictionary of {root} isn't the one that it was written with"
        )

    # The index is much smaller than the token data, so partitioning by size gives too few tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_id = F.floor(F.col("start") / _TOKENS_PER_READ)
    records = (
        read_token_index(spark, path)
        .filter(where)
        .repartition(num_partitions, block_id)
    )
    read_partition = partial(
        _read_records, root.uri(), dictionary, np.dtype(manifest["id_type"]), packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return records.sortWithinPartitions("start").mapInArrow(read_partition, schema)


def _sample_slices(
    texts: DataFrame, encoder: Encoder, num_docs: int, limit: int
) -> list[bytes]:
    size = SLICE_TOKENS * encoder.id_type.itemsize

    def encode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.coalesce_batches(batches, _BYTES_PER_WRITE):
            records = encoder.encode(chunk["text"])
            slices = [
                ids[i : i + size] for ids in records for i in range(0, len(ids), size)
            ]
            yield pa.record_batch({"ids": pa.array(slices, pa.binary())})

    sampled_docs = (
        sample_by_id(texts, texts, num_docs)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    sampled_slices = (
        sampled_docs.mapInArrow(encode_slices, "ids binary")
        .orderBy(F.xxhash64("ids"))
        .limit(limit)
    )
    return sampled_slices.toArrow()["ids"].to_pylist()


def _train_dictionary(samples: list[bytes], size: int) -> tuple[bytes, str]:
    """Train a dictionary, falling back to raw samples, and return it with its origin."""
    try:
        return (
            zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes(),
            "trained",
        )
    except zstandard.ZstdError as error:
        return b"".join(samples)[-size:], f"{len(samples)} raw samples; {error}"


def _write_shard(
    folder: str,
    encoder: Encoder,
    dictionary: bytes,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = arrays.coalesce_batches(batches, _BYTES_PER_WRITE)
    if (first_chunk := next(chunks, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    shard = f"{TaskContext.get().partitionId():07d}-{uuid4().hex}.zst"
    bytes_written = 0
    # Disable compression explicitly, or Arrow infers it from the extension and compresses again.
    with open_folder(folder).open_output_stream(
        f"shards/{shard}", compression=None
    ) as sink:
        for chunk in chain([first_chunk], chunks):
            records = encoder.encode(chunk["text"])
            frames = [compressor.compress(ids) for ids in records]
            lengths = np.array([len(frame) for frame in frames])
            sink.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": [
                        len(ids) // encoder.id_type.itemsize for ids in records
                    ],
                    "shard": pa.repeat(shard, len(chunk)),
                    "offset": bytes_written + arrays.lengths_to_bounds(lengths)[:-1],
                    "length": lengths,
                }
            )
            bytes_written += lengths.sum()


def _read_records(
    folder: str,
    dictionary: bytes,
    id_type: np.dtype,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read and decompress records, coalescing contiguous frames into a single range read."""
    filesystem = open_folder(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        starts, offsets, lengths = (
            batch[n].to_numpy() for n in ("start", "offset", "length")
        )
        shards = batch["shard"].to_numpy(zero_copy_only=False)
        bounds = arrays.lengths_to_bounds(lengths)
        run_starts = arrays.find_run_starts(
            shards, offsets - bounds[:-1], starts // _TOKENS_PER_READ
        )
        for first, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            with filesystem.open_input_file(f"shards/{shards[first]}") as source:
                data = source.read_at(bounds[stop] - bounds[first], offsets[first])
            frames = arrays.unflatten_bytes(
                data, bounds[first : stop + 1] - bounds[first]
            )
            frames.validate()
            records = list(
                map(decompressor.decompress, frames.to_numpy(zero_copy_only=False))
            )
            counts = np.array([len(record) // id_type.itemsize for record in records])
            ids = np.frombuffer(b"".join(records), id_type).astype("<i4")
            if packed:
                ids_column = arrays.unflatten_bytes(
                    ids.tobytes(), arrays.lengths_to_bounds(counts) * ids.itemsize
                )
                ids_column = ids_column.cast(pa.binary())
            else:
                ids_column = arrays.unflatten_lists(
                    ids, arrays.lengths_to_bounds(counts)
                )
            rows = batch[first:stop].select(["doc_id", "start"])
            yield rows.append_column("n_tokens", pa.array(counts)).append_column(
                "ids", ids_column
            )
