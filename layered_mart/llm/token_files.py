"""Store token ids as one Zstandard frame per document, compressed with a shared trained dictionary.

Short documents compress poorly on their own, while block compression requires reading a whole block
to access one document. A shared dictionary captures the redundancy across frames, so each document
can be fetched with a single small read. Dataset directory layout:

    shards/*.zst       concatenated frames, in ascending doc_id order by file name and within each file
    index/             Parquet: doc_id, shard, byte offset and size, token offset within the shard, n_tokens
    shard_starts/      Parquet: shard and its global token offset
    dictionary.zdict   the shared dictionary
    manifest.json      the dictionary's SHA-256, the token id dtype and totals; written last

Shard files are accessed through ``pyarrow.fs``. Each task attempt writes to a unique file name,
and Spark commits the index, so files from failed or duplicate attempts are never referenced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring

from layered_mart.llm.columns import ship_package, sanitized_text
from layered_mart.llm.tokenizer import ID_TYPE, Encoder, Vocabulary, encoder_for
from layered_mart.llm.words import SLICE_BYTES, sizes_to_offsets, slices
from layered_mart.operators.running import running_sum, with_running_aggregates
from layered_mart.storage.files import Folder
from layered_mart.storage.scratch import observe_metrics

DICTIONARY_BYTES, LEVEL = 110 << 10, 3
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2_000, 2_000
_BOUND_CHARS = 32
_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zdict"
_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, start_in_shard bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
    level: int = LEVEL,
) -> dict:
    """Tokenize each full text, append ``end_id``, write a dataset to a new or empty folder, and return its manifest.

    A null or empty text is encoded as just ``end_id``. Null doc_ids sort first, and rows with duplicate
    doc_ids are all written, ordered by text. Other columns are dropped. The dictionary is trained on at
    most ``sample_documents`` documents sampled across the corpus, using short ones in full and a passage
    of ``sample_chars`` characters at a pseudorandom offset in longer ones. It affects only file size.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    ship_package(spark)
    docs = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    encoder = Encoder(vocabulary)
    id_type = "<u2" if max(encoder.id_count - 1, end_id) < 2**16 else "<u4"
    dictionary = _train_zstd_dictionary(
        _encode_to_bytes(
            encoder,
            _sample_passages(docs, sample_documents, sample_chars),
            end_id,
            id_type,
        ),
        level,
    )
    folder.publish(_DICTIONARY, dictionary)
    Folder(spark, f"{folder.path}/shards").create()

    write_partition = partial(
        _write_shard,
        folder.uri("shards"),
        vocabulary,
        end_id,
        id_type,
        dictionary,
        level,
    )
    # A text prefix preserves sort order, spreads a skewed doc_id across shards, and keeps sampled range bounds small.
    partitioned_docs = docs.repartitionByRange(
        "doc_id", substring("text", 1, _BOUND_CHARS)
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    metric_exprs = {
        name: coalesce(F.sum(name), lit(0)) for name in ("n_tokens", "size")
    }
    index, observation = observe_metrics(
        sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA), metric_exprs
    )
    index.write.parquet(f"{folder.path}/index")

    shard_totals = (
        _read_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_starts = with_running_aggregates(
        shard_totals, [], ["shard"], before=running_sum(col("n_tokens"))
    )
    shard_starts.selectExpr(
        "shard", "coalesce(before, 0) AS shard_start"
    ).write.parquet(f"{folder.path}/shard_starts")
    manifest = {
        "vocabulary": vocabulary.name,
        "vocabulary_sha256": sha256(vocabulary.content).hexdigest(),
        "end_id": end_id,
        "id_type": id_type,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "documents": observation.get["row_count"],
        "tokens": observation.get["n_tokens"],
        "bytes": observation.get["size"],
    }
    folder.publish(_MANIFEST, json.dumps(manifest, indent=2))
    return manifest


def read_token_files(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` from a dataset.

    ``ids`` holds little-endian unsigned 32-bit integers. ``where`` filters on the other three
    columns, and only matching frames are read. Raises an error if the dictionary does not match
    the manifest or a frame fails its checksum.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read(_MANIFEST))
    dictionary = folder.read_bytes(_DICTIONARY)
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"{path} was not written with the dictionary that it holds")
    ship_package(spark)
    shard_starts = spark.read.schema("shard string, shard_start bigint").parquet(
        f"{folder.path}/shard_starts"
    )
    index = (
        _read_index(spark, folder)
        .join(shard_starts, "shard")
        .withColumn("start", expr("shard_start + start_in_shard"))
    )
    filtered_index = index.filter(where).select(
        "shard", "offset", "size", "doc_id", "start"
    )
    filtered_index = filtered_index.sortWithinPartitions("shard", "offset")
    read_partition = partial(
        _read_frames, folder.uri("shards"), manifest["id_type"], dictionary
    )
    return filtered_index.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")


def _sample_passages(docs: DataFrame, size: int, max_chars: int) -> pa.Array:
    sampled_docs = docs.sample(min(size / max(docs.count(), 1), 1.0), seed=0)
    passage_expr = f"substring(text, 1 + pmod(hash(doc_id), greatest(length(text) - {max_chars}, 0) + 1), {max_chars})"
    return (
        sampled_docs.selectExpr(passage_expr)
        .limit(size)
        .toArrow()
        .column(0)
        .combine_chunks()
    )


def _encode_to_bytes(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> list[bytes]:
    return [
        np.frombuffer(ids, ID_TYPE).astype(id_type).tobytes()
        for ids in encoder.encode(texts, end_id).to_pylist()
    ]


def _train_zstd_dictionary(samples: list[bytes], level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _write_shard(
    shards_uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_type: str,
    dictionary: bytes,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted documents to one shard file and yield their index rows."""
    chunks = (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    bytes_written = 0
    tokens_written = 0
    with fs.open_output_stream(f"{shards_dir}/{shard_name}", compression=None) as file:
        for docs in chain([first_chunk], chunks):
            serialized = _encode_to_bytes(
                encoder_for(vocabulary), docs["text"], end_id, id_type
            )
            frames = list(map(compressor.compress, serialized))
            file.write(b"".join(frames))
            frame_sizes = np.fromiter(map(len, frames), np.int64)
            token_counts = (
                np.fromiter(map(len, serialized), np.int64)
                // np.dtype(id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "shard": pa.repeat(shard_name, len(docs)),
                    "offset": bytes_written + sizes_to_offsets(frame_sizes)[:-1],
                    "size": frame_sizes,
                    "start_in_shard": tokens_written
                    + sizes_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
            )
            bytes_written, tokens_written = (
                bytes_written + frame_sizes.sum(),
                tokens_written + token_counts.sum(),
            )


def _read_frames(
    shards_uri: str, id_type: str, dictionary: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    frame_groups = (
        group for batch in batches for group in _group_adjacent_frames(batch)
    )
    for shard, shard_groups in groupby(
        frame_groups, lambda group: group["shard"][0].as_py()
    ):
        with fs.open_input_file(f"{shards_dir}/{shard}") as file:
            for group in shard_groups:
                offsets = sizes_to_offsets(group["size"].to_numpy()).tolist()
                data = file.read_at(offsets[-1], group["offset"][0].as_py())
                frames = (
                    decompressor.decompress(data[start:end])
                    for start, end in zip(offsets, offsets[1:])
                )
                token_arrays = [
                    np.frombuffer(frame, id_type).astype(ID_TYPE) for frame in frames
                ]
                token_columns = {
                    "n_tokens": [len(ids) for ids in token_arrays],
                    "ids": [ids.tobytes() for ids in token_arrays],
                }
                yield pa.record_batch(
                    {
                        "doc_id": group["doc_id"],
                        "start": group["start"],
                        **token_columns,
                    }
                )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows into contiguous byte ranges that can each be fetched with one bounded read."""
    shard_codes = index["shard"].dictionary_encode().indices.to_numpy()
    offsets = index["offset"].to_numpy()
    has_gap = np.diff(offsets) != index["size"].to_numpy()[:-1]
    split_points = (
        np.flatnonzero(
            has_gap
            | (np.diff(shard_codes) != 0)
            | (np.diff(offsets // SLICE_BYTES) != 0)
        )
        + 1
    ).tolist()
    return (
        index[start:end]
        for start, end in zip([0, *split_points], [*split_points, len(index)])
        if start < end
    )
