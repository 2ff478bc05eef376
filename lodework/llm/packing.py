"""Packing documents into token sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are tokenised map-side and split only if they exceed the sequence length. The chunks are hash-partitioned
into pools of bounded size, which is the only shuffle, and each pool is bin-packed into sequences of near-equal length.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lodework.functions.sizes import measure
from lodework.llm.columns import text_or_empty
from lodework.llm.crowds import number_hot_key_rows
from lodework.llm.token_ids import TOKEN_ID_DTYPE, EncodedTexts, make_encoder_factory
from lodework.llm.workers import to_python_list
from lodework.workspace import repartition_round_robin

POOL_TEXT_BYTES = 8 << 20

_CHUNK_SCHEMA = (
    "doc_id bigint, ordinal bigint, start bigint, doc_tokens bigint, ids binary"
)
_SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


class Bin(NamedTuple):
    """The total size and indices of the items in one bin."""

    size: int
    items: tuple[int, ...]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and pack the tokens into sequences of length ``capacity``.

    Each output row has a unique ``sequence_id``, the padded ``ids`` as little-endian 32-bit integers, the unpadded
    length ``n_tokens``, and ``pieces``. Each piece describes one chunk: its ``doc_id``, its ``start`` in the document,
    its ``length``, the document's token count ``doc_tokens``, and its ``offset`` in the sequence.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed. Duplicate rows are
    each packed, a null ``doc_id`` stays null, and other columns are ignored. Ties are broken by ``doc_id``, so the
    result does not depend on input partitioning or order. Empty input gives empty output.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    _, text_bytes = measure(texts)
    num_pools = max(1, math.ceil(text_bytes / POOL_TEXT_BYTES))
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_chunks(encoded, capacity)
            for encoded in get_encoder().encode(batches, end_id)
        )

    def pack(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), chunks, capacity, pad_id)

    pool = pmod(xxhash64(lit(seed), "doc_id", "ordinal", "start"), lit(num_pools)).cast(
        "int"
    )
    chunks = (
        number_hot_key_rows(texts, "doc_id", ["text"])
        .mapInArrow(encode_chunks, _CHUNK_SCHEMA)
        .withColumn("pool", pool)
    )
    return (
        repartition_round_robin(chunks, "pool", num_pools)
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into a small number of bins. No item may be larger than ``capacity``.

    Differencing starts from the lower bound on the bin count. Bins within capacity are final. Items from overfull
    bins are partitioned again, using at least one more bin than they overflowed.
    """
    packed = [Bin(size, (item,)) for item, size in enumerate(sizes) if size == capacity]
    pending = [item for item, size in enumerate(sizes) if size < capacity]
    num_bins = 0
    while pending:
        num_bins = max(
            num_bins + 1, math.ceil(sum(sizes[item] for item in pending) / capacity)
        )
        bins = partition([Bin(sizes[item], (item,)) for item in pending], num_bins)
        overfull = [bin_ for bin_ in bins if bin_.size > capacity]
        packed += [bin_ for bin_ in bins if bin_.size <= capacity]
        pending, num_bins = [item for bin_ in overfull for item in bin_.items], len(
            overfull
        )
    return packed


def partition(bins: Sequence[Bin], num_bins: int) -> list[Bin]:
    """Merge ``bins`` into at most ``num_bins`` bins of near-equal size using the largest differencing method.

    Each input bin starts as a partial partition whose other bins are empty. The two partitions with the largest spread
    are merged, pairing the largest bins of one with the smallest of the other, until one remains. A partition is a
    min-heap of its non-empty bins, so a merge touches only as many bins as the smaller partition has.
    """
    # Heap entries are (negated spread, tiebreaker, largest bin size, bins).
    queue = [
        (-bin_.size, tiebreaker, bin_.size, [bin_])
        for tiebreaker, bin_ in enumerate(bins)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, first_largest, first = heapq.heappop(queue)
        _, _, second_largest, second = heapq.heappop(queue)
        source_bins, target_bins = sorted((first, second), key=len)
        source_bins.sort(reverse=True)
        num_empty = num_bins - len(target_bins)
        merged = source_bins[:num_empty]
        for source in source_bins[num_empty:]:
            target = heapq.heappop(target_bins)
            merged.append(Bin(target.size + source.size, target.items + source.items))
        for bin_ in merged:
            heapq.heappush(target_bins, bin_)
        largest = max(first_largest, second_largest, max(merged).size)
        smallest = target_bins[0].size if len(target_bins) == num_bins else 0
        heapq.heappush(queue, (smallest - largest, tiebreaker, largest, target_bins))
    return queue[0][-1] if queue else []


def _split_into_chunks(encoded: EncodedTexts, capacity: int) -> pa.RecordBatch:
    """Split each document into chunks of ``capacity`` token ids. The last chunk may be shorter."""
    chunk_counts = -(-encoded.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * capacity
    ends = np.cumsum(np.minimum(encoded.lengths[doc_indices] - starts, capacity))
    ids = pa.array(
        [chunk.tobytes() for chunk in np.split(encoded.ids, ends[:-1])], pa.binary()
    )
    keys = {
        name: encoded.rows[name].take(doc_indices) for name in ("doc_id", "ordinal")
    }
    return pa.record_batch(
        keys | {"start": starts, "doc_tokens": encoded.lengths[doc_indices], "ids": ids}
    )


def _pack_pool(pool_id: int, chunks: pa.Table, capacity: int, pad_id: int) -> pa.Table:
    order = pc.sort_indices(
        chunks,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    lengths = (
        pc.binary_length(chunks["ids"]).to_numpy().astype(np.int64)
        // TOKEN_ID_DTYPE.itemsize
    )
    bins = pack_bins(lengths[order].tolist(), capacity)
    rows_by_bin = [order.to_numpy()[list(bin_.items)] for bin_ in bins]

    chunk_bytes = to_python_list(chunks["ids"])
    padding = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    ids = [
        b"".join(chunk_bytes[row] for row in rows) + padding * (capacity - bin_.size)
        for rows, bin_ in zip(rows_by_bin, bins)
    ]
    indices = np.concatenate(rows_by_bin)
    layout = (
        chunks.select(["doc_id", "start", "doc_tokens"])
        .take(indices)
        .add_column(2, "length", [lengths[indices]])
    )
    offsets = np.concatenate(
        [np.cumsum(lengths[rows]) - lengths[rows] for rows in rows_by_bin]
    )
    entries = (
        layout.append_column("offset", [offsets]).to_struct_array().combine_chunks()
    )
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(bins)),
            "n_tokens": [bin_.size for bin_ in bins],
            "ids": pa.array(ids, pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, rows_by_bin)], dtype=np.int32), entries
            ),
        }
    )
