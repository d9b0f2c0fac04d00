"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

A folder contains ``part-<task>-<number>.s8b`` files, whose names sort in document order, and a Parquet ``manifest``
that lists them. Each file is a sequence of frames of complete documents. All numbers are little-endian::

    magic            8 bytes, "S8BFRAME"
    counts           4 x uint32: documents, blocks, words, escaped ids
    checksum         uint32, CRC-32 of the rest of the frame
    words            uint64 each
    doc ids          int64 per document
    lengths          uint32 per document
    word offsets     uint32 per block, plus a final end offset
    escape offsets   uint32 per block, plus a final end offset
    escaped ids      uint32 each
    null flags       uint8 per document, 1 if its id is null

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.documents import map_texts, select_texts
from tallyhouse.llm.simple8b import EncodedBlocks, decode, encode
from tallyhouse.llm.tokenizing import ID_TYPE, EncodedDocuments, Encoder
from tallyhouse.operators.running import with_window_columns
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.text import require_absent

_MAGIC = b"S8BFRAME"
_HEADER_FORMAT = "<8s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SECTION_TYPES = tuple(map(np.dtype, ("<u8", "<i8", "<u4", "<u4", "<u4", "<u4", "u1")))
_MANIFEST_SCHEMA = "task int, file string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, file_bytes: int = 256 << 20
) -> None:
    """Write each document's token ids to a new folder, rolling files over after the frame that reaches ``file_bytes``.

    Files get their final names only once complete, and a retried task writes the same documents. Spark commits the
    manifest last, so its presence marks the output as complete.

    A null or empty text produces only the end-of-document id, and long texts are not truncated. Duplicate rows are
    preserved. Ties on ``doc_id`` are broken by text, and null ids sort last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    require_absent(spark, folder)
    Folder(spark, folder).create()
    doc_id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(get_shuffle_partitions(docs), doc_id_order)
        .sortWithinPartitions(doc_id_order, "text")
    )
    manifest = map_texts(
        sorted_docs,
        partial(_write_task, _resolve_folder_uri(spark, folder), encoder, file_bytes),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files, returning one row per document.

    Each row has the ``doc_id``, its token offset in the corpus as ``start``, ``n_tokens``, and ``ids`` as
    little-endian 32-bit integers. A corrupt or truncated file fails the read.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    with_end_offsets = with_window_columns(
        manifest,
        [],
        slices=F.col("task"),
        order=["file"],
        totals={"end": F.col("n_tokens")},
    )
    repartitioned = with_end_offsets.repartition(
        get_shuffle_partitions(manifest), "file"
    )
    return repartitioned.mapInArrow(
        partial(_read_task, _resolve_folder_uri(spark, folder)), _DOCUMENT_SCHEMA
    )


def serialize_frame(documents: EncodedDocuments) -> bytes:
    """Serialize a batch of documents as a single frame."""
    encoded = encode(documents.ids)
    doc_ids = documents.doc_ids
    sections = (
        encoded.words,
        doc_ids.fill_null(0).to_numpy(),
        documents.lengths,
        encoded.word_offsets,
        encoded.escape_offsets,
        encoded.escaped,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    body = b"".join(
        section.astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_TYPES)
    )
    counts = (
        len(doc_ids),
        len(encoded.word_offsets) - 1,
        len(encoded.words),
        len(encoded.escaped),
    )
    return struct.pack(_HEADER_FORMAT, _MAGIC, *counts, zlib.crc32(body)) + body


def read_frames(stream: BinaryIO) -> Iterator[EncodedDocuments]:
    """Yield the documents in an open file, one frame at a time. Does not require a Spark session."""
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("not a frame of token ids")
        _, n_documents, n_blocks, words, escaped, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        counts = (
            words,
            n_documents,
            n_documents,
            n_blocks + 1,
            n_blocks + 1,
            escaped,
            n_documents,
        )
        section_offsets = lengths_to_offsets(
            np.array(
                [count * dtype.itemsize for count, dtype in zip(counts, _SECTION_TYPES)]
            )
        )
        body = stream.read(int(section_offsets[-1]))
        if zlib.crc32(body) != checksum:
            raise ValueError("a frame of token ids is damaged")

        sections = (
            np.frombuffer(body, *layout)
            for layout in zip(_SECTION_TYPES, counts, section_offsets)
        )
        words, doc_ids, lengths, word_offsets, escape_offsets, escaped, null_flags = (
            sections
        )
        ids = decode(EncodedBlocks(words, escaped, word_offsets, escape_offsets))
        yield EncodedDocuments(
            pa.array(doc_ids, mask=null_flags.astype(bool)),
            ids,
            lengths.astype(np.int64),
        )


def _write_task(
    address: str, encoder: Encoder, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = fs.FileSystem.from_uri(address)
    partition_id = TaskContext.get().partitionId()
    file_index = 0
    frames = encoder.encode(batches)
    frame = next(frames, None)
    while frame is not None:
        file_name = f"part-{partition_id:07d}-{file_index:05d}.s8b"
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        n_documents = n_tokens = 0
        with file_system.open_output_stream(temp_path) as stream:
            while frame is not None and (not n_documents or stream.tell() < file_bytes):
                stream.write(serialize_frame(frame))
                n_documents, n_tokens = n_documents + len(
                    frame.lengths
                ), n_tokens + len(frame.ids)
                frame = next(frames, None)
        file_system.move(temp_path, f"{folder}/{file_name}")
        file_index += 1
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "file": [file_name],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )


def _read_task(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = fs.FileSystem.from_uri(address)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        token_offset = entry["end"] - entry["n_tokens"]
        with file_system.open_input_stream(f"{folder}/{entry['file']}") as stream:
            for frame in read_frames(stream):
                yield _frame_to_batch(frame, token_offset)
                token_offset += len(frame.ids)
        if token_offset != entry["end"]:
            raise ValueError(
                f"{entry['file']} does not hold the {entry['n_tokens']} ids that the manifest lists"
            )


def _frame_to_batch(frame: EncodedDocuments, token_offset: int) -> pa.RecordBatch:
    offsets = lengths_to_offsets(frame.lengths)
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(frame.ids.astype(ID_TYPE, copy=False)),
    ]
    ids = pa.Array.from_buffers(pa.large_binary(), len(frame.lengths), buffers).cast(
        pa.binary()
    )
    starts = token_offset + offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": frame.doc_ids,
            "start": starts,
            "n_tokens": frame.lengths,
            "ids": ids,
        }
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark path to a local path or URI that ``pyarrow.fs`` accepts."""
    file_system, path = Folder(spark, folder).resolve()
    uri = file_system.makeQualified(path).toUri()
    if uri.getScheme() == "file":
        return uri.getPath()
    parts = urlsplit(uri.toString())
    return parts._replace(
        scheme="s3" if parts.scheme == "s3a" else parts.scheme
    ).geturl()
