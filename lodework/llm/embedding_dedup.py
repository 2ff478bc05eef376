"""Near-duplicate detection for embeddings using an inverted multi-index.

Exact duplicates are merged first. Each distinct vector is then indexed in its home cell and probes the nearby cells.
Two vectors are a candidate pair if either probes the other's cell, which halves the search radius that a one-way
search would need. A pair counts only in the direction with the smaller excess distance, so links can be counted
without being materialized. Each candidate pair is verified by its exact cosine similarity.
A clique of near duplicates would make its cell's work quadratic, so it gets its own cell that only non-members search.

The search radius is calibrated: an evaluation sample is compared with all vectors, and the radius is the smallest that
achieves the target recall on both the sample's ground-truth links and simulated links exactly at the threshold.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, struct, when, xxhash64

from lodework.llm.cliques import Cliques, fit_cliques
from lodework.llm.components import (
    UnionFind,
    connected_components,
    assign_component_ids,
    nonzero_indices,
)
from lodework.llm.multi_index import CodewordDistances, Codebooks, fit_codebooks
from lodework.operators.batches import (
    from_binary,
    reduce_partitions,
    slice_batches,
    to_binary,
    to_matrix,
)
from lodework.operators.lookups import lookup_join, salted_join
from lodework.operators.sampling import draw
from lodework.operators.tiles import cut_into_tiles
from lodework.sources.readers import create_dataframe
from lodework.workspace import stage_as_parquet

logger = logging.getLogger(__name__)

# Comparing a vector with a thousand others costs about as much as shuffling it to one more cell.
CELL_VECTORS = 1024
MIN_CODEWORDS = 4
# A skewed cell is split into tiles of about this many query vectors by at most as many indexed vectors.
TILE_VECTORS = 4096
PANEL_VECTORS = 1024
# A clique gets its own cell if it would fill one and at least this many of its members are in the evaluation sample.
MIN_PANEL_MEMBERS = 3
SAMPLE_PER_CODEWORD = 128
MAX_SAMPLE_BYTES = 64 << 20

_ROWS_PER_PRODUCT = 256
# Candidate search radii. The last is an upper bound on any cell's excess distance for a unit vector.
_REACHES = np.linspace(0, 6, 3073)
_PLACED = (
    "first_id bigint, copies bigint, vector binary, home bigint, cells array<bigint>"
)
_PARTNERS = "first_id bigint, partners bigint, root bigint"


class NearDuplicates(NamedTuple):
    """The duplicate ``groups`` and the index's ``recall`` on the evaluation sample (None if it has no true links)."""

    groups: DataFrame
    recall: float | None


class _AnnIndex(NamedTuple):
    """The codebooks, the search radius (``reach``) and the cliques, whose cells are numbered after the grid cells."""

    codebooks: Codebooks
    reach: float
    cliques: Cliques

    @property
    def grid_cells(self) -> int:
        return len(self.codebooks.first) * len(self.codebooks.second)

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return each vector's home cell and all cells it probes. Clique members probe only later cliques."""
        distances, (clique_ids, is_near) = self.codebooks.locate(
            unit_vectors
        ), self.cliques.locate(unit_vectors)
        home_cells = np.where(
            clique_ids < 0, distances.homes, self.grid_cells + clique_ids
        )
        near_rows, near_cliques = np.nonzero(is_near)
        probes = *distances.traverse(self.reach), (
            near_rows,
            self.grid_cells + near_cliques,
        )
        rows, cells = map(np.concatenate, zip(*probes))
        mask = (clique_ids[rows] < 0) | (cells >= home_cells[rows])
        offsets = np.cumsum(
            [0, *np.bincount(rows[mask], minlength=len(unit_vectors))], dtype=np.int32
        )
        return home_cells, pa.ListArray.from_arrays(
            offsets, cells[mask][rows[mask].argsort(kind="stable")]
        )


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    target_recall: float = 0.999,
    seed: int = 0,
) -> NearDuplicates:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``min_cosine``.

    Each output row has ``n_links`` (its number of links to other rows), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that id is its own). Vectors that are null, empty or all zeros, or that
    contain a null or non-finite value, are never linked. Neither are vectors of different dimensions, or rows with a
    null id, which are kept with a null ``component_id``. Identical vectors are always linked, as are duplicate rows,
    which each produce an output row. Each id is assumed to identify one vector. Other columns are ignored, and empty
    input gives empty output.

    The codebooks are fitted on at most ``MAX_SAMPLE_BYTES`` of vectors; every row is indexed and queried.
    """
    is_valid = expr("""
        vec_id IS NOT NULL AND exists(embedding, number -> number != 0)
        AND forall(embedding, number -> abs(number) < double('inf'))
    """)
    # Two hashes give a 128-bit digest: collisions are negligible, and it is far cheaper to shuffle than the vector.
    digest = struct(
        xxhash64("embedding").alias("a"),
        xxhash64(F.size("embedding"), "embedding").alias("b"),
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        when(is_valid, digest).alias("digest"),
        "embedding",
    )
    id_digests = stage_as_parquet(rows.drop("embedding"))
    deduped = (
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(expr("min(vec_id) first_id"), expr("count(*) copies"))
    )
    distinct_vectors = stage_as_parquet(
        deduped.withColumns({"digest": digest, "width": F.size("embedding")})
    )

    neighbor_dfs = [create_dataframe(embeddings.sparkSession, [], _PARTNERS)]
    recall_counts = np.zeros(2)
    for width, size in (
        distinct_vectors.groupBy("width").count().filter("count > 1").collect()
    ):
        vectors = distinct_vectors.filter(col("width") == width).drop("digest", "width")
        index, eval_link_counts = _fit_index(
            vectors, size, width, min_cosine, target_recall, seed
        )
        neighbor_dfs.append(_search_neighbors(vectors, index, min_cosine))
        recall_counts += eval_link_counts
    stats = _aggregate_links_and_components(
        distinct_vectors, stage_as_parquet(reduce(DataFrame.union, neighbor_dfs))
    )

    invalid_rows = id_digests.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    groups = invalid_rows.unionByName(
        salted_join(id_digests.dropna(), stats, "digest").drop("digest")
    )
    recall = float(recall_counts[0] / recall_counts[1]) if recall_counts[1] else None
    return NearDuplicates(
        groups.withColumn("kept", expr("vec_id <=> component_id")), recall
    )


def _aggregate_links_and_components(
    distinct_vectors: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``digest``."""
    roots = connected_components(partners.select("first_id", "root").toDF("a", "b"))
    components = assign_component_ids(roots, "node").selectExpr(
        "node AS first_id", "component_id"
    )
    linked = (
        partners.groupBy("first_id")
        .agg(F.sum("partners").alias("partners"))
        .join(components, "first_id", "left")
    )
    return distinct_vectors.join(linked.hint("merge"), "first_id", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )


def _fit_index(
    vectors: DataFrame,
    size: int,
    width: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> tuple[_AnnIndex, tuple[int, int]]:
    """Fit the index and return it with the (recalled, total) ground-truth link counts of the evaluation sample."""
    num_codewords = max(MIN_CODEWORDS, math.ceil(math.sqrt(size / CELL_VECTORS)))
    sample_size = max(
        2,
        min(
            max(PANEL_VECTORS, num_codewords * SAMPLE_PER_CODEWORD),
            MAX_SAMPLE_BYTES // (8 * width),
        ),
    )
    # Downsample before the limit so that each task does not send a full sample of its own.
    downsampled = vectors.filter(
        pmod(draw("first_id", seed, "thinning"), lit(size)) < 2 * sample_size + 32
    )
    sample = (
        downsampled.orderBy(draw("first_id", seed, "order"))
        .limit(sample_size)
        .toArrow()
    )
    normalized = _l2_normalize(to_matrix(sample["embedding"]))
    codebooks = fit_codebooks(normalized, num_codewords)
    eval_vectors = normalized[:PANEL_VECTORS]
    cliques = fit_cliques(
        eval_vectors,
        min_cosine,
        max(MIN_PANEL_MEMBERS, CELL_VECTORS * len(eval_vectors) / size),
    )

    rotated = _rotate_randomly(normalized, min_cosine, np.random.default_rng(seed))
    simulated_links = sum(
        _count_by_search_radius(
            codebooks.locate(a),
            codebooks.locate(b),
            np.arange(len(a)),
            np.arange(len(a)),
        )
        for a, b in zip(
            *(
                np.array_split(x, len(normalized) // _ROWS_PER_PRODUCT + 1)
                for x in (normalized, rotated)
            )
        )
    )
    true_links = _count_ground_truth_links(
        vectors, sample[:PANEL_VECTORS], codebooks, cliques, min_cosine
    )
    radius_idx = max(
        hist.cumsum().searchsorted(target_recall * hist.sum())
        for hist in (simulated_links, true_links)
    )
    recalled = true_links[: radius_idx + 1].sum()
    total = true_links.sum()
    logger.info(
        "a reach of %.3f finds %d of the panel's %d true links",
        _REACHES[radius_idx],
        recalled,
        total,
    )
    return _AnnIndex(codebooks, float(_REACHES[radius_idx]), cliques), (recalled, total)


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _count_ground_truth_links(
    vectors: DataFrame,
    eval_sample: pa.Table,
    codebooks: Codebooks,
    cliques: Cliques,
    min_cosine: float,
) -> np.ndarray:
    """Compare the evaluation sample with all vectors and count its true links by required search radius.

    Links involving clique members are never missed. They are excluded because their volume would mask other misses.
    """
    ids_and_vectors = eval_sample["first_id"].to_numpy(), _l2_normalize(
        to_matrix(eval_sample["embedding"])
    )
    eval_broadcast = vectors.sparkSession.sparkContext.broadcast(ids_and_vectors)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        eval_ids, eval_vectors = eval_broadcast.value
        eval_distances = codebooks.locate(eval_vectors)
        eval_not_in_clique = cliques.locate(eval_vectors)[0] < 0
        for batch in slice_batches(batches, _ROWS_PER_PRODUCT):
            unit_vectors = _l2_normalize(to_matrix(batch["embedding"]))
            links = (eval_vectors @ unit_vectors.T >= min_cosine) & (
                eval_ids[:, None] != batch["first_id"].to_numpy()
            )
            links &= np.outer(eval_not_in_clique, cliques.locate(unit_vectors)[0] < 0)
            yield _count_by_search_radius(
                eval_distances, codebooks.locate(unit_vectors), *nonzero_indices(links)
            )

    return reduce_partitions(vectors, count_links, np.add, _REACHES.nbytes)


def _count_by_search_radius(
    a: CodewordDistances, b: CodewordDistances, a_rows: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Return a histogram over ``_REACHES`` of the minimum search radius at which each pair becomes a candidate."""
    min_radii = np.minimum(
        a.excess(a_rows, b.homes[b_rows]), b.excess(b_rows, a.homes[a_rows])
    )
    return np.bincount(_REACHES.searchsorted(min_radii), minlength=len(_REACHES))


def _search_neighbors(
    vectors: DataFrame, index: _AnnIndex, min_cosine: float
) -> DataFrame:
    """Return neighbor counts (schema ``_PARTNERS``) from each cell's verified pairs and from clique membership."""
    dtype = (
        np.float32
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else np.float64
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ROWS_PER_PRODUCT):
            matrix = to_matrix(batch["embedding"], dtype)
            home_cells, probe_cells = index.place(_l2_normalize(matrix))
            index_columns = {
                "vector": to_binary(matrix),
                "home": home_cells,
                "cells": probe_cells,
            }
            yield pa.record_batch(
                {"first_id": batch["first_id"], "copies": batch["copies"]}
                | index_columns
            )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(
            tile, _l2_normalize(from_binary(tile["vector"], dtype)), index, min_cosine
        )

    assigned = stage_as_parquet(vectors.mapInArrow(assign_cells, _PLACED))
    in_clique = col("home") >= index.grid_cells
    is_home_cell = col("cell") == col("home")
    probes = assigned.withColumn("cell", explode("cells")).drop("cells")
    probes = probes.withColumns(
        {"filed": is_home_cell, "seeker": ~(is_home_cell & in_clique)}
    )
    hits = (
        cut_into_tiles(probes, "first_id", TILE_VECTORS)
        .groupBy("cell", "tile")
        .applyInArrow(verify_tile, _PARTNERS)
    )

    clique_members = assigned.filter(in_clique)
    clique_totals = clique_members.groupBy("home").agg(
        F.sum("copies").alias("rows"), F.min("first_id").alias("root")
    )
    return hits.union(
        lookup_join(clique_members, clique_totals, "home").selectExpr(
            "first_id", "rows - copies", "root"
        )
    )


def _verify_candidates(
    tile: pa.Table, unit_vectors: np.ndarray, index: _AnnIndex, min_cosine: float
) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Each linked vector gets its neighbor count including duplicates (``partners``) and its union-find ``root``.
    """
    cell = tile["cell"][0].as_py()
    ids, home_cells, copies, is_indexed = (
        tile[name].to_numpy() for name in ("first_id", "home", "copies", "filed")
    )
    query_rows = np.flatnonzero(tile["seeker"])
    indexed_rows = np.flatnonzero(is_indexed)
    partners = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    index_matrix = unit_vectors[indexed_rows].T
    for batch_rows in np.split(
        query_rows, range(_ROWS_PER_PRODUCT, len(query_rows), _ROWS_PER_PRODUCT)
    ):
        linked = unit_vectors[batch_rows] @ index_matrix >= min_cosine
        linked[
            is_indexed[batch_rows],
            indexed_rows.searchsorted(batch_rows[is_indexed[batch_rows]]),
        ] = False
        row_mask = linked.any(axis=1)
        column_mask = linked.any(axis=0)
        if not row_mask.any():
            continue
        a = batch_rows[row_mask]
        b = indexed_rows[column_mask]
        linked = linked[row_mask].compress(column_mask, axis=1)
        if cell < index.grid_cells:
            excess_ab, excess_ba = index.codebooks.mutual_excess(
                unit_vectors[a], home_cells[a], unit_vectors[b], cell
            )
            linked &= (excess_ab < excess_ba) | (
                (excess_ab == excess_ba) & (ids[a, None] < ids[b])
            )
        partners[a] += np.einsum("ab,b->a", linked, copies[b])
        partners[b] += np.einsum("ab,a->b", linked, copies[a])
        union_find.unite_marked(a, b, linked)
    return pa.table(
        {"first_id": ids, "partners": partners, "root": ids[union_find.all_roots()]}
    ).filter(partners > 0)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision. Scaling by a power of two first prevents overflow and underflow."""
    matrix = np.ldexp(
        matrix.astype(np.float64),
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
