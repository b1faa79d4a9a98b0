"""A random-projection forest over a single bounded shard of vectors.

Each tree recursively splits its points at the median of their projections onto the line through two
random points. Search is best-first, with one priority queue for the unexplored branches of all
trees, and computes exact scores for the points in the visited leaves. To rank by inner product,
points are augmented with an extra coordinate that gives them equal norms (Bachrach et al., RecSys
2014); that coordinate is 0 for queries.
"""

import heapq
import io
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

PROBES = 64


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all rows by a common factor so that the maximum L2 norm is 1."""
    vectors = vectors / np.abs(vectors).max()
    return (vectors / np.linalg.norm(vectors, axis=-1).max()).astype(np.float32)


def _build_tree(points: np.ndarray, num_leaves: int, rng: np.random.Generator) -> tuple:
    """Build a balanced tree's hyperplanes and leaves. Node ``n`` has children ``2n`` and ``2n + 1``."""
    normals = np.zeros((num_leaves, points.shape[1]), np.float32)
    thresholds = np.zeros(num_leaves)
    # Pad with a few duplicate points so that all nodes on a level have the same size.
    members = np.resize(
        rng.permutation(len(points)), (1, -(-len(points) // num_leaves) * num_leaves)
    )
    while (num_nodes := len(members)) < num_leaves:
        rows = np.arange(num_nodes)
        half = members.shape[1] // 2
        pivot_a, pivot_b = points[
            members[rows, rng.integers(2 * half, size=(2, num_nodes))]
        ]
        direction = (
            pivot_a - pivot_b + rng.normal(0, 1e-6, pivot_a.shape).astype(np.float32)
        )
        direction /= np.linalg.norm(direction, axis=1, keepdims=True)
        projections = np.einsum("npd,nd->np", points[members], direction)
        order = np.argsort(projections, axis=1)
        normals[num_nodes : 2 * num_nodes] = direction
        thresholds[num_nodes : 2 * num_nodes] = projections[
            rows, order[:, half - 1 : half + 1].T
        ].mean(axis=0)
        members = np.take_along_axis(members, order, axis=1).reshape(
            2 * num_nodes, half
        )
    return normals[:, :-1], thresholds, members.astype(np.int32)


class Forest(NamedTuple):
    """Vectors sorted by id, their trees, and the number of leaves a search visits (``effort``)."""

    ids: np.ndarray
    vectors: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray
    effort: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        seed: int,
    ) -> "Forest":
        """Build a forest over all vectors, with an initial search budget of one leaf per tree."""
        points = _scale_by_max_norm(vectors)
        points = np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )
        num_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        rng = np.random.default_rng(seed)
        tree_arrays = zip(
            *(_build_tree(points, num_leaves, rng) for _ in range(num_trees))
        )
        normals, thresholds, members = map(np.stack, tree_arrays)
        return cls(
            ids,
            vectors,
            normals,
            thresholds,
            members.reshape(num_trees * num_leaves, -1),
            num_trees,
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def _leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by total squared distance to the hyperplanes crossed."""
        num_trees, num_leaves = self.thresholds.shape
        margins = memoryview(
            (self.normals @ _scale_by_max_norm(query) - self.thresholds).ravel()
        )
        queue = [(0.0, tree * num_leaves, 1) for tree in range(num_trees)]
        while queue:
            distance, tree_offset, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = margins[tree_offset + node]
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (distance + margin * margin, tree_offset, node ^ 1)
                )
            yield tree_offset + node - num_leaves

    def _rerank(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates and their scores, excluding the query's own id.

        ``candidates`` must hold row indices in ascending order.
        """
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
        scores = np.einsum("pd,d->p", self.vectors.take(candidates, axis=0), query)
        if len(candidates) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top ``k`` ids and inner products, breaking ties by ascending id."""
        leaves = self._leaves(query)
        is_candidate = np.zeros(len(self.ids), bool)
        while np.count_nonzero(is_candidate) < min(k + 1, len(self.ids)):
            is_candidate[self.members[list(islice(leaves, int(self.effort)))]] = True
        rows, scores = self._rerank(np.flatnonzero(is_candidate), query_id, query, k)
        return self.ids[rows], scores

    def tuned(self, k: int, recall: float, seed: int) -> "Forest":
        """Return a copy with ``effort`` tuned to reach the target ``recall``.

        Recall is measured against brute-force search, using ``PROBES`` sampled vectors as queries.
        """
        all_rows = np.arange(len(self.ids))
        visit_counts = [self.effort]
        for probe in np.random.default_rng(seed).permutation(all_rows)[:PROBES]:
            true_neighbours, _ = self._rerank(
                all_rows, self.ids[probe], self.vectors[probe], k
            )
            missing = set(true_neighbours.tolist())
            for num_visited, leaf in enumerate(self._leaves(self.vectors[probe]), 1):
                if not missing:
                    break
                hits = missing.intersection(self.members[leaf].tolist())
                missing -= hits
                visit_counts += [num_visited] * len(hits)
        effort = int(np.quantile(visit_counts, recall, method="higher"))
        return self._replace(effort=max(self.effort, effort))
