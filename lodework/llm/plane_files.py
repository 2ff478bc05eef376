"""Store token ids in compressed binary files that support random access.

The ids of all documents are concatenated into one stream and split into fixed-size chunks. Each chunk is transposed
into byte planes or bit planes, and each plane is compressed as a zstandard frame. The high-order planes are nearly
constant, so this compresses far better than the raw ids.

A dataset is a directory of files, each holding a contiguous range of the stream::

    planes of chunk 0 | planes of chunk 1 | ... | footer | footer offset (8 bytes, little-endian) | MAGIC

The footer is a single-row Arrow stream containing the layout, the chunk index and the document index. The Parquet
table ``manifest`` lists the files with their ``start`` offset in the stream. It is committed last and references only
the output of successful tasks, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lodework.llm.columns import text_or_empty
from lodework.llm.crowds import number_hot_key_rows
from lodework.llm.offsets import with_start_offsets
from lodework.llm.token_ids import TOKEN_ID_DTYPE, EncodedTexts, make_encoder_factory
from lodework.llm.workers import slice_by_size
from lodework.sources.files import qualify_path, list_file_names
from lodework.workspace import stage_as_parquet

MAGIC = b"IDPLANE1"
MANIFEST = "manifest"

_OFFSET_BYTES = 8
_IDS_PER_READ = 1 << 20
_FILE_STATS_SCHEMA = "part int, file string, n_documents bigint, n_ids bigint"
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class PlaneLayout(NamedTuple):
    """The number of ids per chunk, and whether to use bit planes instead of byte planes."""

    chunk_ids: int = 1 << 16
    bit_planes: bool = False

    @property
    def planes(self) -> int:
        return TOKEN_ID_DTYPE.itemsize * (8 if self.bit_planes else 1)

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk into a matrix with one row per plane, least significant first."""
        planes = ids.view(np.uint8).reshape(len(ids), TOKEN_ID_DTYPE.itemsize).T
        return (
            np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
            if self.bit_planes
            else planes
        )

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes. This is the inverse of ``split``."""
        if self.bit_planes:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
            )
        return np.ascontiguousarray(planes.T).view(TOKEN_ID_DTYPE).ravel()


def write_plane_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer: str,
    eos_id: int,
    layout: PlaneLayout = PlaneLayout(),
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, write the ids in ``doc_id`` order and return the manifest.

    Documents are range-partitioned by ``doc_id``, and each task encodes its partition directly into one file.
    ``output_dir`` must be new or empty, on a file system accessible to both Spark and Arrow.

    A null or empty text produces only the EOS id, and a long text may span multiple chunks. Null ``doc_id`` values
    sort first, and rows with a duplicate ``doc_id`` are all written, ordered by text. Other columns are ignored.
    Empty input produces no data files.
    """
    spark = documents.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if list_file_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    get_encoder = make_encoder_factory(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = get_encoder().encode(batches, eos_id)
        if first_batch := next(encoded_batches, None):
            partition_id = TaskContext.get().partitionId()
            file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.planes"
            n_documents, n_ids = _write_file(
                f"{output_dir}/{file_name}",
                chain([first_batch], encoded_batches),
                layout,
            )
            entry = {
                "part": np.int32([partition_id]),
                "file": [file_name],
                "n_documents": [n_documents],
                "n_ids": [n_ids],
            }
            yield pa.record_batch(entry)

    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    partitioned = number_hot_key_rows(texts, "doc_id", ["text"]).repartitionByRange(
        "doc_id", "ordinal"
    )
    file_stats = stage_as_parquet(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _FILE_STATS_SCHEMA
        )
    )
    with_start_offsets(file_stats, "part", "n_ids").write.parquet(
        f"{output_dir}/{MANIFEST}"
    )
    return _read_manifest(spark, output_dir)


def read_plane_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    input_dir = qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = _resolve_filesystem(f"{input_dir}/{entry['file']}")
            with file_system.open_input_file(path) as source:
                yield from PlaneFileReader(source).documents(entry["start"])

    manifest = _read_manifest(spark, input_dir)
    partitioned_by_file = manifest.repartitionById(
        (manifest.agg(F.max("part")).first()[0] or 0) + 1, "part"
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class PlaneFileReader:
    """Random-access reader for an open plane file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_end = source.size() - _OFFSET_BYTES - len(MAGIC)
        if (
            footer_end < 0
            or source.read_at(len(MAGIC), footer_end + _OFFSET_BYTES) != MAGIC
        ):
            raise ValueError("this is not a whole file of id planes")
        footer_start = int.from_bytes(
            source.read_at(_OFFSET_BYTES, footer_end), "little"
        )
        footer = pa.ipc.open_stream(
            source.read_at(footer_end - footer_start, footer_start)
        ).read_next_batch()
        self.layout = PlaneLayout(
            *(footer[name][0].as_py() for name in PlaneLayout._fields)
        )
        self.doc_ids = footer["doc_ids"].flatten()
        self.doc_bounds = footer["doc_bounds"].flatten().to_numpy()
        self._plane_bounds = footer["plane_bounds"].flatten().to_numpy()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return int(self.doc_bounds[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the file's ids in the range ``[start, stop)``, fetching only the chunks that overlap it."""
        if not 0 <= start < stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {len(self)}"
            )
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, (stop - 1) // chunk_size + 1)
        ]
        return np.concatenate(chunks)[start % chunk_size :][: stop - start]

    def documents(self, file_start: int) -> Iterator[pa.RecordBatch]:
        lengths = np.diff(self.doc_bounds)
        for rows in slice_by_size(lengths, _IDS_PER_READ):
            bounds = self.doc_bounds[rows.start : rows.stop + 1]
            ids_per_doc = np.split(
                self.read(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
            )
            columns = {
                "doc_id": self.doc_ids[rows],
                "start": file_start + bounds[:-1],
                "n_tokens": lengths[rows],
            }
            yield pa.record_batch(
                columns
                | {"ids": pa.array([ids.tobytes() for ids in ids_per_doc], pa.binary())}
            )

    def _chunk(self, chunk_index: int) -> np.ndarray:
        bounds = self._plane_bounds[chunk_index * self.layout.planes :][
            : self.layout.planes + 1
        ]
        compressed = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        frames = np.split(compressed, bounds[1:-1] - bounds[0])
        planes = np.stack(
            [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
        )
        return self.layout.join(
            planes,
            min(self.layout.chunk_ids, len(self) - chunk_index * self.layout.chunk_ids),
        )


def _write_file(
    uri: str, encoded_batches: Iterable[EncodedTexts], layout: PlaneLayout
) -> tuple[int, int]:
    """Write one file and return its document and id counts. Only the indexes and a few chunks are held in memory."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    doc_ids = []
    doc_lengths = [[0]]
    plane_bounds = [0]
    with file_system.open_output_stream(path) as sink:

        def write_chunks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), layout.chunk_ids):
                for plane in layout.split(ids[start : start + layout.chunk_ids]):
                    plane_bounds.append(
                        plane_bounds[-1]
                        + sink.write(compressor.compress(plane.tobytes()))
                    )

        pending_ids = np.empty(0, TOKEN_ID_DTYPE)
        for batch in encoded_batches:
            # Copy the column, because a slice would keep the whole batch of texts in memory.
            doc_ids.append(pa.concat_arrays([batch.rows["doc_id"]]))
            doc_lengths.append(batch.lengths)
            pending_ids = np.concatenate([pending_ids, batch.ids])
            full_chunks, pending_ids = np.split(
                pending_ids, [len(pending_ids) - len(pending_ids) % layout.chunk_ids]
            )
            write_chunks(full_chunks)
        write_chunks(pending_ids)

        doc_bounds = np.cumsum(np.concatenate(doc_lengths))
        indexes = {
            "plane_bounds": plane_bounds,
            "doc_ids": pa.concat_arrays(doc_ids),
            "doc_bounds": doc_bounds,
        }
        sink.write(_build_footer(layout, indexes))
        sink.write(plane_bounds[-1].to_bytes(_OFFSET_BYTES, "little") + MAGIC)
    return len(doc_bounds) - 1, int(doc_bounds[-1])


def _build_footer(layout: PlaneLayout, indexes: dict) -> pa.Buffer:
    index_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in indexes.items()
    }
    footer = pa.record_batch(
        {name: [value] for name, value in layout._asdict().items()} | index_columns
    )
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        buffer, footer.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(footer)
    return buffer.getvalue()


def _read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{dataset_dir}/{MANIFEST}"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
