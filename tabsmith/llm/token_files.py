"""Binary files of token ids with random access to individual documents.

Each file holds an ascending ``doc_id`` range in the Zstandard seekable format: one frame per
document, with its token ids as little-endian integers; a skippable frame listing the document ids;
and the seek table, with a checksum per frame. ``manifest.json`` lists the files in order. It is
written last, and every task attempt uses a unique file name, so orphan files from failed or
duplicate attempts are never read.
"""

import uuid
from array import array
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsmith.llm.ranges import IdRanges
from tabsmith.llm.seekable import Frame, SeekableReader, SeekableWriter
from tabsmith.llm.vocabulary import Vocabulary
from tabsmith.llm.words import counts_to_offsets, positions_in_group
from tabsmith.llm.workers import (
    SLICE_BYTES,
    ColumnBatch,
    split_batches_by_key,
    map_batches,
    run_slices,
    slice_batches,
)
from tabsmith.operators.skew import get_parallelism
from tabsmith.sources.storage import list_dir, ensure_dir, read_json, write_json

_MANIFEST = "manifest.json"
_FRAME_SCHEMA = "doc_id bigint, frame binary, size bigint, checksum bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenFile:
    """The manifest entry for one file."""

    name: str
    first_doc_id: int
    n_docs: int
    n_tokens: int


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files, using ``id_bytes`` bytes per token id.

    The executors open it with PyArrow, so it must be on a mounted, HDFS, S3 or GCS file system.
    """

    folder: str
    id_bytes: int
    files: Sequence[TokenFile]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        end_id: int,
        n_files: int | None = None,
        level: int = 3,
    ) -> "TokenFiles":
        """Tokenize each text, append ``end_id``, and write about ``n_files`` files to a new folder.

        A null or empty text is encoded as just ``end_id``. Rows with the same ``doc_id`` are all
        written consecutively. Rows with a null ``doc_id`` cannot be looked up, so they are dropped.
        Frames are compressed map-side, so they are shuffled instead of the raw text.
        """
        spark = docs.sparkSession
        if _MANIFEST in list_dir(spark, folder):
            raise FileExistsError(f"{folder} already holds token files")
        uri = ensure_dir(spark, folder)
        id_bytes = 2 if max(vocabulary.encoder.size - 1, end_id) < 1 << 16 else 4
        texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
            "doc_id IS NOT NULL"
        )

        compress = partial(_tokenize_and_compress, vocabulary, end_id, id_bytes, level)
        frames = (
            map_batches(texts, compress, _FRAME_SCHEMA)
            .withColumn("file", IdRanges.fit(texts, n_files).of(col("doc_id")))
            .repartition("file")
            .sortWithinPartitions("file", "doc_id", "checksum")
        )
        entry_schema = (
            "name string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
        )
        entry_rows = map_batches(
            frames, partial(_write_files, uri, id_bytes), entry_schema
        ).collect()
        files = [
            TokenFile(*row)
            for row in sorted(entry_rows, key=lambda row: row.first_doc_id)
        ]
        manifest = {"id_bytes": id_bytes, "files": [asdict(file) for file in files]}
        write_json(spark, f"{folder}/{_MANIFEST}", manifest)
        return cls(uri, id_bytes, files)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        """Open the output of a completed ``write`` by loading the folder's manifest."""
        manifest = read_json(spark, f"{folder}/{_MANIFEST}")
        files = [TokenFile(**file) for file in manifest["files"]]
        return cls(ensure_dir(spark, folder), manifest["id_bytes"], files)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents as ``doc_id, start, n_tokens, ids``, verifying every checksum.

        ``start`` is the document's global token offset; ``ids`` are little-endian 32-bit integers.
        """

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for file_index, _ in split_batches_by_key(batches, "id"):
                with self._opened(file_index) as file:
                    yield from file.documents(np.arange(len(file.doc_ids)))

        n_partitions = max(min(len(self.files), get_parallelism(spark)), 1)
        return map_batches(
            spark.range(0, len(self.files), 1, n_partitions),
            read_files,
            _DOCUMENT_SCHEMA,
        )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Like ``read``, but decompress only the documents whose ``doc_id`` is in ``doc_ids``."""

        def fetch_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for file_index, file_batches in groupby(
                split_batches_by_key(batches, "file"), itemgetter(0)
            ):
                with self._opened(file_index) as file:
                    for _, batch in file_batches:
                        yield from file.documents(
                            file.frames_of(batch["doc_id"].to_numpy())
                        )

        ranges = IdRanges([file.first_doc_id for file in self.files])
        requests = (
            doc_ids.select(col("doc_id").cast("bigint"))
            .distinct()
            .withColumn("file", ranges.of(col("doc_id")))
            .filter("file >= 0")
            .repartition("file")
            .sortWithinPartitions("file", "doc_id")
        )
        return map_batches(requests, fetch_frames, _DOCUMENT_SCHEMA)

    @cached_property
    def _starts(self) -> list[int]:
        return list(accumulate((file.n_tokens for file in self.files), initial=0))

    @contextmanager
    def _opened(self, file_index: int) -> Iterator["_OpenFile"]:
        file_system, path = FileSystem.from_uri(
            f"{self.folder}/{self.files[file_index].name}"
        )
        with file_system.open_input_file(path) as file:
            yield _OpenFile(
                SeekableReader(file), self.id_bytes, self._starts[file_index]
            )


class _OpenFile:
    def __init__(self, reader: SeekableReader, id_bytes: int, start: int):
        self.reader = reader
        self.id_type = f"<u{id_bytes}"
        self.doc_ids = np.frombuffer(reader.payload(len(reader.sizes) - 1), "<i8")
        self.n_tokens = reader.sizes[:-1].astype(np.int64) // id_bytes
        self.starts = start + counts_to_offsets(self.n_tokens)

    def frames_of(self, doc_ids: np.ndarray) -> np.ndarray:
        first_frames = np.searchsorted(self.doc_ids, doc_ids)
        return positions_in_group(
            np.searchsorted(self.doc_ids, doc_ids, "right") - first_frames, first_frames
        )

    def documents(self, frame_indices: np.ndarray) -> Iterator[ColumnBatch]:
        for batch_slice in run_slices(
            np.cumsum(self.n_tokens[frame_indices]) // SLICE_BYTES
        ):
            batch_indices = frame_indices[batch_slice]
            yield {
                "doc_id": self.doc_ids[batch_indices],
                "start": self.starts[batch_indices],
                "n_tokens": self.n_tokens[batch_indices],
                "ids": [
                    self._ids(frame_index) for frame_index in batch_indices.tolist()
                ],
            }

    def _ids(self, frame_index: int) -> bytes:
        return (
            np.frombuffer(self.reader.content(frame_index), self.id_type)
            .astype("<u4")
            .tobytes()
        )


def _tokenize_and_compress(
    vocabulary: Vocabulary,
    end_id: int,
    id_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    compressor = zstandard.ZstdCompressor(level)
    for batch in slice_batches(batches):
        documents = vocabulary.encoder.encode(batch["text"]).ended_with(end_id)
        frames = [
            Frame.of(ids.astype(f"<u{id_bytes}").tobytes(), compressor)
            for ids in documents
        ]
        yield {"doc_id": batch["doc_id"], **dict(zip(Frame._fields, zip(*frames)))}


def _write_files(
    folder: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for file_index, file_batches in groupby(
        split_batches_by_key(batches, "file"), itemgetter(0)
    ):
        name = f"tokens-{file_index:05d}-{uuid.uuid4().hex}.zst"
        doc_ids, n_tokens = array("q"), 0
        with file_system.open_output_stream(
            f"{path}/{name}", None, SLICE_BYTES
        ) as file:
            writer = SeekableWriter(file)
            for _, batch in file_batches:
                doc_ids.extend(batch["doc_id"].to_pylist())
                for frame in map(
                    Frame, *(batch[field].to_pylist() for field in Frame._fields)
                ):
                    writer.add(frame)
                    n_tokens += frame.size // id_bytes
            writer.add(Frame.skippable(np.array(doc_ids, "<i8").tobytes()))
            writer.finish()
        entry = TokenFile(name, doc_ids[0], len(doc_ids), n_tokens)
        yield {field: [value] for field, value in asdict(entry).items()}
