"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder of ``*.records`` files, each with an ``*.index``, and a Parquet ``manifest`` that lists
them in order. All numbers are little-endian.

    record    u64 payload length | u32 masked CRC-32 of those 8 bytes | payload | u32 masked CRC-32 of the payload
    payload   i64 doc_id | u8 doc_id non-null flag | u8 bytes per token id, 2 or 4 | token ids
    index     per record: u64 file offset | u64 size | u64 token count

Each task attempt writes uniquely named files, and only files listed in the manifest, which Spark commits, are
part of the dataset. At worst, a lost executor leaves orphaned files that are never read.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sagwatch.llm.batches import SLICE_BYTES, sizes_to_offsets, iter_slices
from sagwatch.llm.byte_pairs import TextEncoder
from sagwatch.llm.corpus import sanitized_text
from sagwatch.session import make_package_importable, get_shuffle_partitions
from sagwatch.sources import files

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "part int, piece int, name string, n_records long, n_tokens long"
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SEQUENCE_SPARK_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_BUFFER_BYTES = 2**20
_MAX_OPEN_FILES = 64


class CorruptRecord(ValueError):
    """Raised when a record's length or content does not match its checksum."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write one record per row in ascending ``doc_id`` order.

    ``folder`` must be shared by all executors and must not already contain a dataset. Files roll over once they
    reach ``file_bytes``. Null text is treated as empty and stored as just ``end_id``. Null ids sort last, and
    ties are broken by text. Empty input produces a dataset with no record files.
    """
    spark = docs.sparkSession
    make_package_importable(spark)
    folder = files.qualify_path(spark, folder)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def encode_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int]]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            encoded = encoder.value(rows["text"])
            sequences = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            for doc_id, token_ids in zip(rows["doc_id"].to_pylist(), sequences):
                yield frame_record(
                    _encode_payload(doc_id, np.append(token_ids, end_id))
                ), len(token_ids) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        records = encode_records(batches)
        for file_number, first_record in zip(count(), records):
            name = f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}"
            index = _write_file(
                f"{folder}/{name}", chain([first_record], records), file_bytes
            )
            columns = [
                np.int32([partition_id]),
                np.int32([file_number]),
                [name],
                [len(index)],
                [int(index["n_tokens"].sum())],
            ]
            yield pa.record_batch(
                columns, ["part", "piece", "name", "n_records", "n_tokens"]
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    id_order = F.asc_nulls_last("doc_id")
    sorted_df = texts_df.repartitionByRange(
        id_order, F.substring("text", 1, 16)
    ).sortWithinPartitions(id_order, "text")
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file sequentially, validating every record.

    The columns are ``doc_id``; ``start``, the token count of all preceding records; ``n_tokens``; and ``ids``
    as little-endian unsigned 32-bit integers. A corrupt or truncated file raises ``CorruptRecord``.
    """
    folder = files.qualify_path(spark, folder)

    def scan_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            index, token_offsets = _read_index(folder, manifest_entry)
            filesystem, path = _resolve_filesystem(
                f"{folder}/{manifest_entry['name']}.records"
            )
            with filesystem.open_input_stream(
                path, buffer_size=_BUFFER_BYTES
            ) as stream:
                yield from zip(
                    map(stream.read, index["size"].tolist()), token_offsets.tolist()
                )

    return _read_manifest(spark, folder).mapInArrow(
        lambda batches: _decode_record_batches(scan_records(batches)),
        _SEQUENCE_SPARK_SCHEMA,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the rows of ``read_token_records`` in a shuffled order determined only by ``seed``.

    Only the index entries are shuffled. Each record is then fetched by its offset.
    """
    folder = files.qualify_path(spark, folder)

    def read_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            index, token_offsets = _read_index(folder, manifest_entry)
            columns = [
                pa.repeat(manifest_entry["name"], len(index)),
                index["offset"],
                index["size"],
                token_offsets,
            ]
            yield pa.record_batch(columns, ["name", "offset", "size", "start"])

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        filesystem, path = _resolve_filesystem(folder)
        open_cached = lru_cache(_MAX_OPEN_FILES)(
            lambda name: filesystem.open_input_file(f"{path}/{name}.records")
        )
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield open_cached(entry["name"]).read_at(
                entry["size"], entry["offset"]
            ), entry["start"]

    index_df = _read_manifest(spark, folder).mapInArrow(
        read_index_entries, "name string, offset long, size long, start long"
    )
    shuffle_key = F.xxhash64(F.lit(seed), "start")
    shuffled_df = index_df.repartitionByRange(
        get_shuffle_partitions(spark), shuffle_key
    ).sortWithinPartitions(shuffle_key)
    return shuffled_df.mapInArrow(
        lambda batches: _decode_record_batches(fetch_records(batches)),
        _SEQUENCE_SPARK_SCHEMA,
    )


def frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecord("a record does not match its length or checksums")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, because a plain CRC detects errors poorly in data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def _encode_payload(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    byte_width = 2 if token_ids.max() < 2**16 else 4
    return (
        _HEADER.pack(doc_id or 0, doc_id is not None, byte_width)
        + token_ids.astype(f"<u{byte_width}").tobytes()
    )


def _decode_record_batches(
    records: Iterable[tuple[bytes, int]],
) -> Iterator[pa.RecordBatch]:
    """Decode (record, token offset) pairs into Arrow batches of bounded size."""
    rows, batch_bytes = [], 0
    for record, start in records:
        payload = unframe_record(record)
        doc_id, has_id, byte_width = _HEADER.unpack_from(payload)
        token_ids = np.frombuffer(
            payload, f"<u{byte_width}", offset=_HEADER.size
        ).astype("<u4")
        rows.append(
            {
                "doc_id": doc_id if has_id else None,
                "start": start,
                "n_tokens": len(token_ids),
                "ids": token_ids.tobytes(),
            }
        )
        batch_bytes += len(record)
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_ARROW_SCHEMA)


def _write_file(
    base_uri: str, records: Iterator[tuple[bytes, int]], file_bytes: int
) -> np.ndarray:
    """Write records until the file reaches ``file_bytes`` or the input ends, then write and return the index."""
    filesystem, path = _resolve_filesystem(base_uri)
    filesystem.create_dir(os.path.dirname(path))
    entries, offset = [], 0
    with filesystem.open_output_stream(
        f"{path}.records", buffer_size=_BUFFER_BYTES
    ) as stream:
        for record, n_tokens in records:
            stream.write(record)
            entries.append((offset, len(record), n_tokens))
            offset += len(record)
            if offset >= file_bytes:
                break
    index = np.array(entries, _INDEX_ENTRY)
    with filesystem.open_output_stream(f"{path}.index") as stream:
        stream.write(index.tobytes())
    return index


def _read_index(folder: str, manifest_entry: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a file's index, validated against the manifest, and each record's global token offset."""
    filesystem, path = _resolve_filesystem(f"{folder}/{manifest_entry['name']}.index")
    with filesystem.open_input_stream(path) as stream:
        index = np.frombuffer(stream.read(), _INDEX_ENTRY)
    if (len(index), index["n_tokens"].sum()) != (
        manifest_entry["n_records"],
        manifest_entry["n_tokens"],
    ):
        raise CorruptRecord(f"{path} does not match the manifest")
    return index, manifest_entry["start"] + sizes_to_offsets(index["n_tokens"])[:-1]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read and repartition the manifest. The unpartitioned window only processes one small row per file."""
    make_package_importable(spark)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.literal(f"{folder}/manifest")
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("part", "piece")) - F.col(
        "n_tokens"
    )
    return manifest_df.withColumn("start", token_offset).repartition(
        get_shuffle_partitions(spark)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
