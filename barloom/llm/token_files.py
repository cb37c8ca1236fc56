"""Read and write token ids as binary files of compressed bit or byte planes, with a chunk index.

The token ids of all documents form one stream of little-endian unsigned 32-bit integers, in
ascending ``doc_id`` order. The output folder contains:

- ``ids/*.planes``: consecutive segments of the stream, ordered by file name. Each file is a series
  of chunks with a fixed number of ids; only the last may be shorter. Each chunk is transposed into
  4 byte planes or 32 bit planes, least significant first, and each plane is one Zstandard frame.
- ``documents``: Parquet with each document's ``file``, ``start`` in the stream and ``n_tokens``.
- ``chunks``: Parquet with each chunk's ``file``, ``start``, ``n_ids``, byte ``offset``,
  ``plane_bytes`` and ``crc32``. It is written last, so it also serves as the completion marker.

A null text is treated as an empty document, which contains only the end id. A null ``doc_id`` sorts
last. Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Other columns
are ignored. An empty table produces a complete folder with no ids. Each text, however long, is
encoded by a single task in linear time and memory, and may span many chunks.
"""

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    to_record_batch,
    iter_slices,
)
from barloom.llm.library_encoder import LibraryEncoder
from barloom.llm.tables import save_step
from barloom.session import get_cpu_bound_task_count
from barloom.sources.folders import HadoopPath

_CHUNK_SCHEMA = "start LONG, n_ids INT, offset LONG, plane_bytes ARRAY<INT>, crc32 LONG"
_DOCUMENT_SCHEMA = "start LONG, doc_id LONG, n_tokens LONG"
_FILE_SCHEMA = f"file STRING, n_ids LONG, chunks ARRAY<STRUCT<{_CHUNK_SCHEMA}>>, documents ARRAY<STRUCT<{_DOCUMENT_SCHEMA}>>"
_READ_SCHEMA = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
# Each distinct word in a slice is encoded once, so larger slices save more repeated work.
_SLICE_BYTES = 6 * 2**20


@dataclass(frozen=True)
class TokenFileLayout:
    """File format options. ``planes`` is ``byte`` or ``bit``; files roll over at either file limit."""

    planes: str = "byte"
    chunk_ids: int = 2**16
    level: int = 3
    file_ids: int = 2**28
    file_documents: int = 500_000

    def __post_init__(self) -> None:
        if self.planes not in ("byte", "bit") or self.chunk_ids < 1:
            raise ValueError("planes must be 'byte' or 'bit', and chunk_ids at least 1")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new folder shared by all executors.

    Texts are shuffled once, to range-partition them by ``doc_id``. Files are renamed into place only
    when complete, and task retries write identical bytes, so the write tolerates executor loss.
    """
    folder = HadoopPath(docs.sparkSession, path)
    if folder.glob("*"):
        raise FileExistsError(f"{path} is not empty")
    uri = folder.uri()
    arrow_schema = ddl_to_arrow_schema(_FILE_SCHEMA)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_docs = _encode_documents(batches, tokenizer_json, end_id)
        for file_number, first_doc in enumerate(encoded_docs):
            file_name = (
                f"ids/{TaskContext.get().partitionId():07d}-{file_number:05d}.planes"
            )
            metadata = _write_file(
                uri, file_name, chain([first_doc], encoded_docs), layout
            )
            yield pa.RecordBatch.from_pylist([metadata], arrow_schema)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = save_step(sorted_df.mapInArrow(write_partition, _FILE_SCHEMA))

    # The unpartitioned window is cheap: it processes only one name and one count per file.
    file_offset = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    with_offsets_df = files_df.join(
        files_df.select("file", file_offset.alias("before")), "file"
    )
    for index_name in ("documents", "chunks"):
        index_df = with_offsets_df.select("file", "before", F.inline(index_name))
        index_df = index_df.withColumn("start", F.col("before") + F.col("start")).drop(
            "before"
        )
        index_df.write.parquet((folder / index_name).path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (as raw stream bytes)."""
    folder = HadoopPath(spark, path)
    uri = folder.uri()
    arrow_schema = ddl_to_arrow_schema(_READ_SCHEMA)

    def read_index_by_file(index_name: str, *columns: str) -> DataFrame:
        index_df = spark.read.parquet((folder / index_name).path)
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("start", *columns))
        ).alias(index_name)
        return (
            index_df.repartition(get_cpu_bound_task_count(spark), "file")
            .groupBy("file")
            .agg(sorted_entries)
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, chunks, documents in zip(*batch.columns):
                decoded_chunks = _read_chunks(uri, file.as_py(), chunks.as_py())
                for columns in _split_documents(decoded_chunks, documents.values):
                    yield to_record_batch(columns, arrow_schema)

    chunks_df = read_index_by_file("chunks", "n_ids", "offset", "plane_bytes", "crc32")
    files_df = chunks_df.join(
        read_index_by_file("documents", "doc_id", "n_tokens"), "file"
    )
    return files_df.mapInArrow(read_files, _READ_SCHEMA)


def read_window(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Return the ids at stream positions ``[start, stop)``, reading only the overlapping chunks."""
    folder = HadoopPath(spark, path)
    chunks_df = spark.read.parquet((folder / "chunks").path)
    overlapping_df = chunks_df.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    )
    parts = [np.empty(0, "<u4")]
    for chunk in sorted(overlapping_df.collect(), key=lambda chunk: chunk.start):
        [ids] = _read_chunks(folder.uri(), chunk.file, [chunk.asDict()])
        parts.append(ids[max(start - chunk.start, 0) : stop - chunk.start])
    return np.concatenate(parts)


def to_planes(ids: np.ndarray, planes: str) -> np.ndarray:
    """Transpose ids into byte or bit planes, with one row of bytes per plane."""
    byte_planes = np.ascontiguousarray(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    if planes == "byte":
        return byte_planes
    return np.packbits(
        np.unpackbits(byte_planes, 0, bitorder="little"), 1, bitorder="little"
    )


def from_planes(planes: np.ndarray, n_ids: int) -> np.ndarray:
    if len(planes) == 32:
        bits = np.unpackbits(planes, 1, count=n_ids, bitorder="little")
        planes = np.packbits(bits, 0, bitorder="little")
    return np.ascontiguousarray(planes.T).ravel().view("<u4")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator:
    """Yield each document's ``doc_id`` and token ids, with ``end_id`` appended."""
    encoder = None
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        encoder = encoder or LibraryEncoder(tokenizer_json)
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            ids = encoder.encode(batch["text"][row_slice])
            for row_index, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                yield doc_id, np.concatenate([ids.of(row_index), end_token])


def _write_file(
    uri: str, file_name: str, encoded_docs: Iterable, layout: TokenFileLayout
) -> dict:
    """Write documents until the file is full, and return its metadata as a ``_FILE_SCHEMA`` row."""
    file_system, root = _resolve_filesystem(uri)
    file_system.create_dir(f"{root}/ids")
    temp_path = f"{root}/ids/.{uuid.uuid4().hex}.draft"
    compressor = zstandard.ZstdCompressor(level=layout.level)
    documents, chunks, buffered, n_ids = [], [], [], 0

    def write_chunk(ids: np.ndarray) -> None:
        chunk = {
            "start": len(chunks) * layout.chunk_ids,
            "n_ids": len(ids),
            "offset": sink.tell(),
        }
        plane_sizes = [
            sink.write(compressor.compress(plane))
            for plane in to_planes(ids, layout.planes)
        ]
        chunks.append(
            chunk | {"plane_bytes": plane_sizes, "crc32": zlib.crc32(ids.astype("<u4"))}
        )

    with file_system.open_output_stream(temp_path, compression=None) as sink:
        for doc_id, ids in encoded_docs:
            documents.append((n_ids, doc_id, len(ids)))
            buffered.append(ids)
            n_ids += len(ids)
            if n_full_chunks := n_ids // layout.chunk_ids - len(chunks):
                split_points = np.arange(1, n_full_chunks + 1) * layout.chunk_ids
                *full_chunks, remainder = np.split(
                    np.concatenate(buffered), split_points
                )
                buffered = [remainder]
                for full_chunk in full_chunks:
                    write_chunk(full_chunk)
            if n_ids >= layout.file_ids or len(documents) >= layout.file_documents:
                break
        if n_ids % layout.chunk_ids:
            write_chunk(np.concatenate(buffered))
    file_system.move(temp_path, f"{root}/{file_name}")
    return {"file": file_name, "n_ids": n_ids, "chunks": chunks, "documents": documents}


def _read_chunks(uri: str, file_name: str, chunks: list[dict]) -> Iterator[np.ndarray]:
    file_system, root = _resolve_filesystem(uri)
    decompressor = zstandard.ZstdDecompressor()
    with file_system.open_input_file(f"{root}/{file_name}") as source:
        for chunk in chunks:
            offsets = lengths_to_offsets(chunk["plane_bytes"]).tolist()
            compressed = source.read_at(offsets[-1], chunk["offset"])
            planes = [
                decompressor.decompress(compressed[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            matrix = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
            ids = from_planes(matrix, chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"The chunk at byte {chunk['offset']} of {file_name} is damaged"
                )
            yield ids


def _split_documents(
    chunks: Iterator[np.ndarray], documents: pa.StructArray
) -> Iterator[list]:
    """Yield the ``_READ_SCHEMA`` columns for the documents that end in each chunk of a file."""
    starts, doc_ids, lengths = documents.flatten()
    offsets = lengths_to_offsets(lengths.to_numpy())
    buffered, n_read, first = [], 0, 0
    for chunk in chunks:
        buffered.append(chunk)
        n_read += len(chunk)
        stop = int(np.searchsorted(offsets, n_read, "right")) - 1
        if stop > first:
            split_points = offsets[first + 1 : stop + 1] - offsets[first]
            *complete_docs, remainder = np.split(np.concatenate(buffered), split_points)
            packed_ids = [ids.tobytes() for ids in complete_docs]
            yield [
                doc_ids[first:stop],
                starts[first:stop],
                [len(ids) for ids in complete_docs],
                packed_ids,
            ]
            buffered, first = [remainder], stop
    if n_read != offsets[-1]:
        raise ValueError(
            f"The index promises {offsets[-1]} ids, but its chunks hold {n_read}"
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
