"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees (Yianilos, 1993).

Each node partitions its primary points (``residents``) by distance to a vantage point. By the triangle inequality, only
points near the boundary can have a match across it. These are copied to the other side as replicas (``visitors``); for
all other points that side is pruned. The top levels of each tree form a routing tree, which is fitted on a sample and
partitions the fingerprints into overlapping shards. Each shard's task builds the remaining levels.

With distances over all 64 bits, most fingerprints lie near any boundary and pruning is ineffective. Instead, one tree
is built for each of a few bit slices, with a radius of 0 or 1 on that slice. Two fingerprints within the full radius
are within the slice radius in at least one tree, so the search is exact regardless of the sample.

Distance pruning is also ineffective in dense clusters of near-duplicates. To handle these, points already known to be
connected are not compared, and skewed shards are salted to spread their replicas across several tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod

from lodework.llm.components import EDGE_SCHEMA, UnionFind, nonzero_indices
from lodework.operators.sampling import draw

FINGERPRINT_BITS = 64
SHARD_RESIDENTS = 16_384
SAMPLE_PER_SHARD = 32
# Once the sample reaches this cap, shards grow instead: to about 250,000 primary points at 30 billion fingerprints.
MAX_SAMPLE = 1 << 22
# Approximate limit on replicas per task, as a multiple of the number of primary points in a full shard.
VISITORS_PER_RESIDENT = 16

LEAF_PAIRS = 1 << 17
_LEAF_SIZE = 16
_VANTAGE_TRIALS = 8
_TRIAL_POINTS = 256
_BATCHES_PER_DESCENT = 64
_SHARD_ROW_SCHEMA = (
    "tree int, shard int, lots int, fingerprint bigint, resident boolean"
)


class BitView(NamedTuple):
    """A bit mask for measuring Hamming distance, and the maximum distance of a match on those bits."""

    mask: int
    radius: int


class NodeMembers(NamedTuple):
    """Indices of a node's primaries (``residents``) and replicas (``visitors``). Every pair includes a primary."""

    residents: np.ndarray
    visitors: np.ndarray


class Split(NamedTuple):
    """A node split. Points within ``threshold`` of the ``vantage`` point belong to the inner child."""

    view: BitView
    vantage: int
    threshold: int

    def divide(
        self, points: np.ndarray, members: NodeMembers
    ) -> tuple[NodeMembers, NodeMembers]:
        """Return the inner and outer children. Outer primaries are not replicated, as one side must find each pair."""
        radius = self.view.radius
        threshold = self.threshold
        primaries, replicas = members
        primary_dist, replica_dist = (
            np.bitwise_count((points[indices] ^ self.vantage) & self.view.mask)
            for indices in members
        )
        is_inner = primary_dist <= threshold
        outer_replicas = [
            replicas[replica_dist > threshold - radius],
            primaries[is_inner & (primary_dist > threshold - radius)],
        ]
        inner = NodeMembers(
            primaries[is_inner], replicas[replica_dist <= threshold + radius]
        )
        return inner, NodeMembers(primaries[~is_inner], np.concatenate(outer_replicas))


class Branch(NamedTuple):
    """An internal node of a routing tree. Each child is another branch or a shard id."""

    split: Split
    inner: "Branch | int"
    outer: "Branch | int"


def link_fingerprints(fingerprints: DataFrame, radius: int, seed: int = 0) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and have a unique ``fingerprint`` per row. Each shard reduces its pairs to a
    spanning forest, so a cluster of near-duplicates produces roughly one edge per member.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    views = build_tree_views(radius)

    def link_group(group: pa.Table) -> pa.Table:
        return _link_shard(group, views[group["tree"][0].as_py()], seed)

    return (
        partition_into_shards(fingerprints, views, seed)
        .groupBy("tree", "shard", "lot")
        .applyInArrow(link_group, EDGE_SCHEMA)
    )


def partition_into_shards(
    fingerprints: DataFrame, views: Sequence[Sequence[BitView]], seed: int
) -> DataFrame:
    """Route each ``fingerprint`` to its ``shard`` ids in every ``tree``, flagging primary rows as ``resident``.

    ``lot`` is a salt for skewed shards: a replica goes to one salt bucket, while a primary is copied to all of them.
    The number of buckets per shard is estimated from the sample.
    """
    fingerprints = fingerprints.select("fingerprint")
    sample_modulus = max(
        SHARD_RESIDENTS // SAMPLE_PER_SHARD, fingerprints.count() // MAX_SAMPLE + 1
    )
    sample_df = fingerprints.filter(
        pmod(draw("fingerprint", seed, "vantage"), lit(sample_modulus)) == 0
    )
    sample = np.sort(_to_uint64(sample_df.toArrow()["fingerprint"]))

    routing_trees = [
        fit_routing_tree(sample, tree_views, np.random.default_rng(seed), count())
        for tree_views in views
    ]
    salt_counts = {
        (tree_id, shard_id): 1 + extra_salts
        for tree_id, root in enumerate(routing_trees)
        for shard_id, members in route_to_shards(root, sample)
        if (
            extra_salts := len(members.visitors)
            // (SAMPLE_PER_SHARD * VISITORS_PER_RESIDENT)
        )
    }

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_DESCENT)):
            points = np.concatenate(
                [_to_uint64(batch["fingerprint"]) for batch in chunk]
            )
            for tree_id, root in enumerate(routing_trees):
                for shard_id, members in route_to_shards(root, points):
                    yield _build_shard_batch(
                        points,
                        members,
                        tree=tree_id,
                        shard=shard_id,
                        lots=salt_counts.get((tree_id, shard_id), 1),
                    )

    salts_expr = (
        "if(resident, sequence(0L, lots - 1), array(pmod(xxhash64(fingerprint), lots)))"
    )
    return (
        fingerprints.mapInArrow(route_batches, _SHARD_ROW_SCHEMA)
        .withColumn("lot", explode(expr(salts_expr)))
        .drop("lots")
    )


def build_tree_views(radius: int) -> list[tuple[BitView, BitView]]:
    """Return each tree's bit slice and a full-width view, the fallback for points that are equal on the slice.

    The bits are split into ``radius + 1`` blocks. A two-block slice has radius 1 and a one-block slice has radius 0,
    so fingerprints that exceed the radius on every slice differ in more than ``radius`` bits.
    """
    bounds = [FINGERPRINT_BITS * block // (radius + 1) for block in range(radius + 2)]
    spans = [(start, min(start + 2, radius + 1)) for start in range(0, radius + 1, 2)]
    full_view = BitView((1 << FINGERPRINT_BITS) - 1, radius)
    return [
        (BitView((1 << bounds[end]) - (1 << bounds[start]), end - start - 1), full_view)
        for start, end in spans
    ]


def choose_split(
    points: np.ndarray, views: Sequence[BitView], rng: np.random.Generator
) -> Split:
    """Return the split that leaves the fewest candidate pairs, trying a few vantage points and every threshold.

    Requires at least two distinct points.
    """
    sample = rng.choice(points, min(len(points), _TRIAL_POINTS), replace=False)
    vantages = sample[:_VANTAGE_TRIALS]
    candidates = []
    for view in views:
        distances = np.bitwise_count((vantages[:, None] ^ sample) & view.mask)
        inner_frac = np.stack(
            [np.bincount(row, minlength=FINGERPRINT_BITS + 1) for row in distances]
        ).cumsum(axis=1) / len(sample)
        replica_frac = (
            inner_frac
            - np.pad(inner_frac, ((0, 0), (view.radius, 0)))[:, : FINGERPRINT_BITS + 1]
        )
        remaining_pairs = (
            inner_frac**2 + (1 - inner_frac) ** 2 + 2 * replica_frac * (1 - inner_frac)
        )
        # Nothing can be pruned in a dense cluster of near-duplicates, so prefer the most balanced split.
        cost = np.where(
            inner_frac < 1, remaining_pairs + (inner_frac - 0.5) ** 2, np.inf
        )
        vantage_idx, threshold = np.unravel_index(cost.argmin(), cost.shape)
        candidates.append(
            (cost.min(), Split(view, int(vantages[vantage_idx]), int(threshold)))
        )
    return min(candidates)[1]


def fit_routing_tree(
    sample: np.ndarray,
    views: Sequence[BitView],
    rng: np.random.Generator,
    shard_ids: Iterator[int],
) -> Branch | int:
    """Recursively split the sample until each leaf represents one shard, taking ids from ``shard_ids``."""
    if len(sample) <= SAMPLE_PER_SHARD:
        return next(shard_ids)
    split = choose_split(sample, views, rng)
    children = split.divide(sample, _as_primary_members(sample))
    return Branch(
        split,
        *(
            fit_routing_tree(sample[child.residents], views, rng, shard_ids)
            for child in children
        ),
    )


def route_to_shards(
    root: Branch | int, points: np.ndarray
) -> Iterator[tuple[int, NodeMembers]]:
    """Yield the id of each shard that receives points, along with its primaries and replicas."""
    stack = [(root, _as_primary_members(points))]
    while stack:
        node, members = stack.pop()
        if not any(map(len, members)):
            continue
        if isinstance(node, int):
            yield node, members
        else:
            stack += zip((node.inner, node.outer), node.split.divide(points, members))


def find_close_pairs(
    points: np.ndarray,
    members: NodeMembers,
    views: Sequence[BitView],
    rng: np.random.Generator,
    union_find: UnionFind | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over the members and yield each leaf's pairs within the full radius, some in both orders.

    If the caller merges pairs into ``union_find`` as they are yielded, most already-connected pairs are skipped.
    """
    union_find = union_find or UnionFind(len(points))
    stack = [members]
    while stack:
        members = stack.pop()
        blocks = _candidate_blocks(members, union_find)
        if (
            len(members.residents) > _LEAF_SIZE
            and sum(len(a) * len(b) for a, b in blocks) > LEAF_PAIRS
        ):
            stack += choose_split(points[members.residents], views, rng).divide(
                points, members
            )
            continue
        for primaries, candidates in blocks:
            chunk_size = max(1, LEAF_PAIRS // len(primaries))
            for chunk in np.split(
                candidates, range(chunk_size, len(candidates), chunk_size)
            ):
                distances = np.bitwise_count(points[primaries, None] ^ points[chunk])
                rows, columns = nonzero_indices(distances <= views[-1].radius)
                a, b = primaries[rows], chunk[columns]
                yield a[a != b], b[a != b]


def _candidate_blocks(
    members: NodeMembers, union_find: UnionFind
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (primaries, candidates) blocks covering all of a node's pairs except those within its main component."""
    primaries, replicas = members
    if not len(primaries):
        return []
    roots = union_find.roots(primaries)
    # If a majority of primaries share a root, it is the median. Any other choice is correct but prunes less.
    main_root = np.sort(roots)[len(roots) // 2]
    blocks = [
        (primaries[roots != main_root], np.concatenate(members)),
        (
            primaries[roots == main_root],
            replicas[union_find.roots(replicas) != main_root],
        ),
    ]
    return [block for block in blocks if all(map(len, block))]


def _link_shard(shard: pa.Table, views: Sequence[BitView], seed: int) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    points = _to_uint64(shard["fingerprint"])
    is_primary = shard["resident"].to_numpy()
    members = NodeMembers(np.flatnonzero(is_primary), np.flatnonzero(~is_primary))
    union_find = UnionFind(len(points))
    for pairs in find_close_pairs(
        points, members, views, np.random.default_rng(seed), union_find
    ):
        union_find.unite(*pairs)
    roots = points[union_find.all_roots()]
    return pa.table(
        {
            "a": points[points != roots].view(np.int64),
            "b": roots[points != roots].view(np.int64),
        }
    )


def _build_shard_batch(
    points: np.ndarray, members: NodeMembers, **constant_columns: int
) -> pa.RecordBatch:
    indices = np.concatenate(members)
    columns = {
        name: np.full(len(indices), value, np.int32)
        for name, value in constant_columns.items()
    }
    is_primary = np.arange(len(indices)) < len(members.residents)
    return pa.record_batch(
        columns
        | {"fingerprint": points[indices].view(np.int64), "resident": is_primary}
    )


def _as_primary_members(points: np.ndarray) -> NodeMembers:
    return NodeMembers(np.arange(len(points)), np.arange(0))


def _to_uint64(fingerprints: Iterable[int]) -> np.ndarray:
    return np.asarray(fingerprints, np.int64).view(np.uint64)
