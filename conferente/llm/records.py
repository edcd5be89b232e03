"""Store tokenized documents as length-delimited binary records, with an index for shuffled reads.

A dataset is a directory of shards sorted by ascending `doc_id`. All numbers are little-endian.

    part-*.rec   records: u64 length, u32 length checksum, payload, u32 payload checksum
                 payload: i64 doc_id, u8 has-doc_id flag, u8 bytes per token id, unsigned token ids
    part-*.idx   per record: i64 byte offset in the shard, i64 token offset in the shard
    shards/      Parquet manifest, written last: shard, n_records, n_tokens, start (token offset)

Checksums are CRC-32, masked so that they stay reliable on data with embedded checksums.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, octet_length, xxhash64

from conferente.llm.arrays import to_binary_array, lengths_to_offsets
from conferente.llm.batches import broadcast, pieces
from conferente.llm.subwords import Encoder
from conferente.llm.tables import compute_num_tasks
from conferente.llm.words import TokenizedTexts
from conferente.operators.ordering import with_window_columns, running_sum
from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.scratch import materialize
from conferente.runtime.task_files import resolve_file_system

_LENGTH = "<Q"
_CHECKSUM = "<I"
_HEAD = "<q?B"
_INDEX_ENTRY = "<qq"
# The standard CRC masking constant, also used by LevelDB logs and TFRecord files.
_CRC_MASK_DELTA = 0xA282EAD8

_SHARDS_SCHEMA = "shard string, n_records long, n_tokens long"
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
TEXT_BYTES_PER_SHARD = 32 * 2**20
_TEXT_BYTES_PER_CHUNK = 8 * 2**20
_TOKENS_PER_TASK = 16 * 2**20
_TOKENS_PER_BATCH = 2**20
_BUFFER_BYTES = 2**20


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


class Record(NamedTuple):
    """A tokenized document."""

    doc_id: int | None
    ids: np.ndarray


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> None:
    """Tokenize each row's full text, append `end_id`, and write the dataset to a new directory.

    Null text is treated as empty. Null `doc_id`s sort last, and ties are broken by text hash.
    Shards are written to temporary files and renamed on completion, and every task attempt writes
    the same bytes, so retries and speculative execution are safe.
    """
    spark = docs.sparkSession
    output_path = HadoopPath(spark, folder)
    if output_path.exists():
        raise FileExistsError(output_path.uri)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    encoder = broadcast(spark, Encoder(tokenizer_file))
    shards = (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .repartitionByRange(
            compute_num_tasks(docs, text_bytes, text_bytes_per_shard), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, output_path.uri, encoder, end_id), _SHARDS_SCHEMA
        )
    )
    shards = with_window_columns(
        materialize(shards), [], ["shard"], end=running_sum("n_tokens")
    )
    shards = shards.withColumn("start", shards.end - shards.n_tokens).drop("end")
    shards.write.parquet(f"{output_path.uri}/shards")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset), `n_tokens` and packed u32 `ids`.

    Shards are scanned sequentially. A corrupt or missing record raises `CorruptRecord`.
    """
    uri = HadoopPath(spark, folder).uri
    return _read_partitioned_manifest(spark, uri).mapInArrow(
        partial(_scan_shards, uri), _RECORDS_SCHEMA
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `shard`, byte `offset` and `start` without opening the record files."""
    uri = HadoopPath(spark, folder).uri
    scan_fn = partial(_scan_indexes, uri)
    return _read_partitioned_manifest(spark, uri).mapInArrow(
        scan_fn, "shard string, offset long, start long"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Like `read_records`, in a random order set by `seed` alone. Only the index is shuffled."""
    uri = HadoopPath(spark, folder).uri
    sort_key = xxhash64(lit(seed), "start")
    index = read_index(spark, uri).repartitionByRange(
        _count_read_tasks(spark, uri), sort_key
    )
    return index.sortWithinPartitions(sort_key).mapInArrow(
        partial(_fetch_records, uri), _RECORDS_SCHEMA
    )


def masked_checksum(data: bytes) -> bytes:
    """Compute the CRC-32 and mask it by rotating right 15 bits and adding a constant."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) % 2**32)


def serialize_record(record: Record) -> bytes:
    """Serialize a record to its on-disk format."""
    header = struct.pack(
        _HEAD, record.doc_id or 0, record.doc_id is not None, record.ids.itemsize
    )
    payload = header + record.ids.tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_next_record(stream: pa.NativeFile) -> Record:
    """Read and verify the record at the stream's current position."""
    (length,) = struct.unpack(
        _LENGTH, _read_and_verify(stream, struct.calcsize(_LENGTH))
    )
    payload = _read_and_verify(stream, length)
    doc_id, has_id, bytes_per_id = struct.unpack_from(_HEAD, payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEAD))
    return Record(doc_id if has_id else None, ids)


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(struct.calcsize(_CHECKSUM)) != masked_checksum(data):
        raise CorruptRecord("a record is cut off or doesn't match its checksum")
    return data


def _write_shard(
    uri: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(uri)
    shard = f"part-{TaskContext.get().partitionId():08}"
    tmp_prefix = f"{path}/.{uuid4().hex}"
    fs.create_dir(path)
    n_records = n_tokens = 0
    with (
        fs.open_output_stream(
            f"{tmp_prefix}.rec", buffer_size=_BUFFER_BYTES
        ) as record_file,
        fs.open_output_stream(
            f"{tmp_prefix}.idx", buffer_size=_BUFFER_BYTES
        ) as index_file,
    ):
        for chunk in pieces(batches, "text", _TEXT_BYTES_PER_CHUNK):
            ids, offsets = encoder.value.encode(TokenizedTexts(chunk["text"]), end_id)
            spans = pairwise(offsets.tolist())
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), spans, strict=True
            ):
                index_file.write(
                    struct.pack(_INDEX_ENTRY, record_file.tell(), n_tokens)
                )
                record_file.write(serialize_record(Record(doc_id, ids[start:end])))
                n_records, n_tokens = n_records + 1, n_tokens + end - start
    for suffix in (".rec", ".idx"):
        if n_records:
            fs.move(tmp_prefix + suffix, f"{path}/{shard}{suffix}")
        else:
            fs.delete_file(tmp_prefix + suffix)
    if n_records:
        yield pa.record_batch(
            {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
        )


def _read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(f"{uri}/shards")


def _count_read_tasks(spark: SparkSession, uri: str) -> int:
    manifest = _read_manifest(spark, uri)
    return compute_num_tasks(
        manifest, manifest.agg(F.sum("n_tokens")).first()[0] or 0, _TOKENS_PER_TASK
    )


def _read_partitioned_manifest(spark: SparkSession, uri: str) -> DataFrame:
    return _read_manifest(spark, uri).repartitionByRange(
        _count_read_tasks(spark, uri), "shard"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _scan_shards(
    uri: str, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(uri)

    def iter_records() -> Iterator[tuple[int, Record]]:
        for shard in _rows(shards):
            start = shard["start"]
            shard_path = f"{path}/{shard['shard']}.rec"
            with fs.open_input_stream(shard_path, buffer_size=_BUFFER_BYTES) as stream:
                for _ in range(shard["n_records"]):
                    yield start, (record := read_next_record(stream))
                    start += len(record.ids)

    return _iter_record_batches(iter_records())


def _scan_indexes(
    uri: str, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(uri)
    for shard in _rows(shards):
        with fs.open_input_stream(f"{path}/{shard['shard']}.idx") as stream:
            byte_offsets, token_offsets = (
                np.frombuffer(stream.read(), "<i8").reshape(shard["n_records"], 2).T
            )
        shard_names = pa.repeat(shard["shard"], len(byte_offsets))
        yield pa.record_batch(
            {
                "shard": shard_names,
                "offset": byte_offsets,
                "start": shard["start"] + token_offsets,
            }
        )


def _fetch_records(
    uri: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(uri)

    def iter_records() -> Iterator[tuple[int, Record]]:
        for shard, shard_entries in groupby(
            _rows(entries), key=lambda entry: entry["shard"]
        ):
            with fs.open_input_file(f"{path}/{shard}.rec") as file:
                for entry in shard_entries:
                    file.seek(entry["offset"])
                    yield entry["start"], read_next_record(file)

    return _iter_record_batches(iter_records())


def _iter_record_batches(
    records: Iterator[tuple[int, Record]],
) -> Iterator[pa.RecordBatch]:
    pending, n_tokens = [], 0
    for start, record in records:
        pending.append((start, *record))
        if (n_tokens := n_tokens + len(record.ids)) >= _TOKENS_PER_BATCH:
            yield _build_record_batch(*zip(*pending, strict=True))
            pending, n_tokens = [], 0
    if pending:
        yield _build_record_batch(*zip(*pending, strict=True))


def _build_record_batch(
    starts: tuple, doc_ids: tuple, sequences: tuple
) -> pa.RecordBatch:
    lengths = list(map(len, sequences))
    ids = to_binary_array(
        np.concatenate(sequences, dtype="<u4"), lengths_to_offsets(lengths)
    )
    doc_ids = pa.array(doc_ids, pa.int64())
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
    )
