"""Per-block neighbour graph operations: local joins, candidate merging and beam search steps.

The ``unit`` column holds a vector's direction, packed as bytes. Half precision cuts its shuffle size
to a quarter and is accurate enough for graph traversal, except among near-duplicates. Final scores
are computed on the original vectors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyboard.llm.tasks import Batches, from_byte_buffers, to_byte_buffers
from tallyboard.llm.vectors import as_matrix

_MAX_PAIRS_PER_BATCH = 1 << 20


class Precision(NamedTuple):
    """The dtypes for storing and scoring unit vectors, and the Spark SQL type of the scores."""

    unit: type[np.floating]
    score: type[np.floating]
    sql: str


HALF_PRECISION = Precision(np.float16, np.float32, "float")
DOUBLE = Precision(np.float64, np.float64, "double")


class _Links(NamedTuple):
    """Edges as parallel arrays. ``owner`` is the source's index in the block's sorted nodes."""

    owner: np.ndarray
    other: np.ndarray
    score: np.ndarray

    def take(self, indices: np.ndarray) -> "_Links":
        return _Links(*(column[indices] for column in self))

    def plus(self, *others: "_Links") -> "_Links":
        return _Links(*map(np.concatenate, zip(self, *others)))

    def best(self, degree: int) -> np.ndarray:
        """Return the indices of each source's top ``degree`` edges, keeping the first of any duplicates."""
        source_keys = self.owner.astype(np.int64) << 32
        unique_indices = np.unique(source_keys | self.other, return_index=True)[1]
        if self.score.dtype == np.float64:
            # A double cannot be packed into one sort key with the source index, so use its rank.
            distance = np.unique(-self.score[unique_indices], return_inverse=True)[1]
        else:
            distance = (
                (2 - self.score[unique_indices].astype(np.float64)) * 2**30
            ).astype(np.int64)
        sorted_indices = unique_indices[
            np.argsort(source_keys[unique_indices] | distance, kind="stable")
        ]
        counts = np.bincount(self.owner[sorted_indices])
        rank = np.arange(len(sorted_indices)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return sorted_indices[rank < degree]


def pack_unit_vectors(
    vectors: pa.ListArray, dim: int, precision: Precision
) -> pa.BinaryArray:
    """Max-abs scale each non-zero vector and pack its first ``dim`` components as bytes."""
    matrix = as_matrix(vectors, dim)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    scaled = np.ascontiguousarray(matrix[:, :dim], precision.unit)
    return from_byte_buffers(
        np.arange(len(scaled) + 1) * scaled.itemsize * dim, scaled.ravel()
    )


def run_local_join(rows: pa.Table, degree: int, precision: Precision) -> pa.Table:
    """Compare the members of each group pairwise and return each node's top candidate neighbours.

    ``rows`` holds each node's ``unit`` vector, the score a new neighbour must exceed (``bar``) and
    its group memberships in this block (``seats``). Pairs in which neither member is ``fresh`` have
    already been compared and are excluded.
    """
    rows = rows.sort_by("node").combine_chunks().to_batches()[0]
    unit_vectors = _unpack_unit_vectors(rows["unit"], precision)
    nodes = rows["node"].to_numpy()
    thresholds = rows["bar"].to_numpy().astype(precision.score)
    members, is_fresh = _build_membership_matrix(rows["seats"])

    candidates, buffered = (
        _Links(*np.zeros((2, 0), np.int32), np.zeros(0, precision.score)),
        [],
    )
    groups_per_batch = max(_MAX_PAIRS_PER_BATCH // members.shape[1] ** 2, 1)
    for start in range(0, len(members), groups_per_batch):
        group_slice = slice(start, start + groups_per_batch)
        buffered.append(
            _score_candidate_pairs(
                members[group_slice], is_fresh[group_slice], unit_vectors, thresholds
            )
        )
        if sum(
            len(edges.owner) for edges in buffered
        ) > _MAX_PAIRS_PER_BATCH or group_slice.stop >= len(members):
            candidates, buffered = candidates.plus(*buffered), []
            candidates = candidates.take(candidates.best(degree))
    adjacency = _links_to_lists(
        candidates._replace(other=nodes[candidates.other]), len(nodes)
    )
    return pa.table({"node": nodes, **adjacency}).take(np.unique(candidates.owner))


def merge_neighbour_candidates(
    graph: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Keep each node's top ``degree`` existing or candidate neighbours, marking new ones ``fresh``."""
    graph = graph.sort_by("node")
    nodes = graph["node"].to_numpy()
    existing_edges = _links_from_lists(graph, nodes)
    edges = existing_edges.plus(_links_from_lists(candidates, nodes))
    top_indices = edges._replace(
        other=np.unique(edges.other, return_inverse=True)[1]
    ).best(degree)
    adjacency = _links_to_lists(edges.take(top_indices), len(nodes))
    is_fresh = pa.ListArray.from_arrays(
        adjacency["others"].offsets, top_indices >= len(existing_edges.owner)
    )
    return pa.table(
        {"node": nodes, "unit": graph["unit"], **adjacency, "fresh": is_fresh}
    )


def advance_beam_searches(
    searches: pa.Table, fetched: pa.Table, beam: int, precision: Precision
) -> pa.Table:
    """Expand each search's ``pending`` nodes and keep the top ``beam`` nodes seen so far.

    ``fetched`` holds the ``links`` of the pending nodes and the ``unit`` vector of each neighbour.
    Nodes that enter the beam become pending for the next step.
    """
    link_rows = fetched.filter(fetched["unit"].is_null())
    vector_rows = fetched.filter(fetched["unit"].is_valid()).sort_by("node")
    adjacency = dict(zip(link_rows["node"].to_pylist(), link_rows["links"].to_numpy()))
    nodes = vector_rows["node"].to_numpy()
    unit_vectors = vector_rows["unit"].combine_chunks()
    query_vectors = _unpack_unit_vectors(searches["unit"].combine_chunks(), precision)
    unit_vectors = _unpack_unit_vectors(unit_vectors, precision).reshape(
        -1, query_vectors.shape[1]
    )

    state = {
        name: searches[name].to_numpy() for name in ("others", "scores", "pending")
    }
    next_state = {name: [] for name in state}
    for query_vector, beam_nodes, scores, pending in zip(
        query_vectors, *state.values()
    ):
        reachable = np.concatenate(
            [beam_nodes, *(adjacency[node] for node in pending if node in adjacency)]
        )
        candidates = np.append(beam_nodes, np.setdiff1d(reachable, beam_nodes))
        scores = np.append(
            scores,
            unit_vectors[np.searchsorted(nodes, candidates[len(beam_nodes) :])]
            @ query_vector,
        )
        top_indices = np.argsort(-scores, kind="stable")[:beam]
        next_state["others"].append(candidates[top_indices])
        next_state["scores"].append(scores[top_indices])
        next_state["pending"].append(
            candidates[top_indices[top_indices >= len(beam_nodes)]]
        )
    updated_columns = {name: pa.array(values) for name, values in next_state.items()}
    return pa.table(
        {
            name: updated_columns.get(name, searches[name])
            for name in searches.column_names
        }
    )


def nearest_in_tiles(k: int, batches: Batches) -> Batches:
    """Yield at least the exact ``k`` nearest ``rows`` per query in each tile, excluding self-matches."""
    for batch in batches:
        for tile in batch.to_struct_array():
            queries, rows = tile["queries"].values, tile["rows"].values
            vector_arrays = [
                side.field("vector").cast(pa.list_(pa.float64()))
                for side in (queries, rows)
            ]
            unit_vectors = as_matrix(pa.concat_arrays(vector_arrays))
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            similarities = unit_vectors[: len(queries)] @ unit_vectors[len(queries) :].T
            num_candidates = min(k + 1, len(rows))
            row_indices = np.argpartition(similarities, -num_candidates)[
                :, -num_candidates:
            ].ravel()
            query_indices = np.arange(len(queries)).repeat(num_candidates)
            query_id = queries.field("id").to_numpy()[query_indices]
            vec_id = rows.field("id").to_numpy()[row_indices]
            pairs = {
                "query_id": query_id,
                "vec_id": vec_id,
                "score": similarities[query_indices, row_indices],
            }
            yield pa.record_batch(pairs).filter(query_id != vec_id)


def _build_membership_matrix(
    memberships: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return member indices, padded with -1, and their ``fresh`` flags, with one row per group."""
    flattened = memberships.flatten()
    group_indices = np.unique(
        flattened.field("circle").to_numpy(), return_inverse=True
    )[1]
    node_indices = np.repeat(np.arange(len(memberships)), memberships.value_lengths())
    # Deduplicate memberships, since mutual neighbours appear twice in each other's group.
    unique_keys, inverse = np.unique(
        group_indices * len(memberships) + node_indices, return_inverse=True
    )
    group_sizes = np.bincount(unique_keys // len(memberships))
    is_occupied = np.arange(group_sizes.max()) < group_sizes[:, None]
    members = np.full(is_occupied.shape, -1, np.int32)
    is_fresh = np.zeros_like(is_occupied)
    members[is_occupied] = unique_keys % len(memberships)
    is_fresh[is_occupied] = (
        np.bincount(inverse, flattened.field("fresh").to_numpy(False)) > 0
    )
    return members, is_fresh


def _score_candidate_pairs(
    members: np.ndarray,
    is_fresh: np.ndarray,
    unit_vectors: np.ndarray,
    thresholds: np.ndarray,
) -> _Links:
    vectors = unit_vectors[members]
    group_size = members.shape[1]
    similarities = vectors @ np.ascontiguousarray(vectors.swapaxes(1, 2))
    pair_indices = np.flatnonzero(
        similarities > np.where(members < 0, np.inf, thresholds[members])[:, :, None]
    )
    left = pair_indices // group_size
    right = left - left % group_size + pair_indices % group_size
    sources = members.take(left)
    targets = members.take(right)
    is_new = (
        (targets >= 0)
        & (sources != targets)
        & (is_fresh.take(left) | is_fresh.take(right))
    )
    return _Links(sources, targets, similarities.take(pair_indices)).take(is_new)


def _unpack_unit_vectors(packed: pa.BinaryArray, precision: Precision) -> np.ndarray:
    components = to_byte_buffers(packed.cast(pa.binary()))[1].view(precision.unit)
    matrix = components.astype(precision.score).reshape(max(len(packed), 1), -1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        np.finfo(np.float32).tiny
    )
    return matrix


def _links_from_lists(rows: pa.Table, nodes: np.ndarray) -> _Links:
    neighbours = rows["others"].combine_chunks()
    scores = rows["scores"].combine_chunks()
    sources = np.repeat(
        np.searchsorted(nodes, rows["node"].to_numpy()), neighbours.value_lengths()
    )
    return _Links(sources, neighbours.flatten().to_numpy(), scores.flatten().to_numpy())


def _links_to_lists(edges: _Links, num_nodes: int) -> dict[str, pa.ListArray]:
    offsets = np.searchsorted(edges.owner, np.arange(num_nodes + 1)).astype(np.int32)
    return {
        "others": pa.ListArray.from_arrays(offsets, edges.other),
        "scores": pa.ListArray.from_arrays(offsets, edges.score),
    }
