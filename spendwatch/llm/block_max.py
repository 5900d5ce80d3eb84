"""Exact top-k search over sparse vectors with a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011. Vectors
are assigned sequential IDs and split into blocks, and each term stores its maximum weight per
block. These maxima give an upper bound on the scores in a block. Blocks are scored in descending
order of upper bound until no remaining block can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from spendwatch.llm.batches import concat_ranges
from spendwatch.llm.words import counts_to_run_ids

BLOCK_VECTORS = 64

# A sparse vector: term IDs in ascending order, and their positive weights.
Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """A block-max index over `vectors`. Bounds are tightest when similar vectors are adjacent."""

    def __init__(self, vectors: Sequence[Vector], vocabulary_size: int) -> None:
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector_terms for vector_terms, _ in vectors)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vector_weights for _, vector_weights in vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        self._vector = counts_to_run_ids(
            np.array([len(vector_terms) for vector_terms, _ in vectors], np.int64)
        )[term_order]
        self._weight = weights[term_order]

        # A cell holds the contiguous postings for one (term, block) pair.
        self._blocks = len(vectors) // BLOCK_VECTORS + 1
        cells = terms[term_order] * self._blocks + self._vector // BLOCK_VECTORS
        cells, self._first, self._postings = np.unique(
            cells, return_index=True, return_counts=True
        )
        cell_terms, self._block = np.divmod(cells, self._blocks)
        self._maximum = np.maximum.reduceat(self._weight, self._first)
        self._first_cell = np.searchsorted(cell_terms, np.arange(vocabulary_size + 1))

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of up to `k` top vectors that share a term with `query`.

        Results are sorted by descending score, with ties broken by lowest ID.
        """
        terms, weights = query
        cell_counts = self._first_cell[terms + 1] - self._first_cell[terms]
        cells = concat_ranges(self._first_cell[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        upper_bounds = np.bincount(
            self._block[cells], query_weights * self._maximum[cells], self._blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 1
        while len(pending_blocks):
            block_mask = np.zeros(self._blocks, bool)
            block_mask[pending_blocks[:step]] = True
            cell_mask = block_mask[self._block[cells]]
            dot_products = self._products(cells[cell_mask], query_weights[cell_mask])
            candidates = np.flatnonzero(
                dot_products >= scores[-1] if len(top_ids) == k else dot_products
            )
            top_ids = np.concatenate((top_ids, candidates))
            scores = np.concatenate((scores, dot_products[candidates]))
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = 4 * step
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending_blocks] == scores[-1]) & (
                    pending_blocks * BLOCK_VECTORS < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > scores[-1]) | can_win_tie
                ]
        return top_ids, scores

    def _products(self, cells: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        """Return the dot products over the postings in `cells`, indexed by vector ID."""
        postings = concat_ranges(self._first[cells], self._postings[cells])
        partial_scores = (
            np.repeat(query_weights, self._postings[cells]) * self._weight[postings]
        )
        return np.bincount(self._vector[postings], partial_scores)
