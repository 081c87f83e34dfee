"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

The indexed rows are split into blocks, and each term's postings record its maximum weight per
block (Ding and Suel, 2011). These maxima give an upper bound on a query's cosine similarity to any
row in a block. Blocks are scored in descending order of that bound, and those that cannot improve
the top k are pruned.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fieldcast.llm.arrays import (
    bounded_slices,
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

BLOCK_ROWS = 32
POSTINGS_PER_BATCH = 2**20


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row ``offsets`` into ``terms`` and positive ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored term and weight."""
        return lengths_to_parent_indices(np.diff(self.offsets))

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        """Return the selected rows in the given order."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )


class Neighbours(NamedTuple):
    """Each query's nearest ``rows`` and their ``cosines``, padded with -1 and 0 respectively."""

    rows: np.ndarray
    cosines: np.ndarray
    opened_blocks: np.ndarray

    @classmethod
    def none(cls, n_queries: int, k: int) -> "Neighbours":
        """Return an empty result, with no blocks scored yet."""
        return cls(
            np.full((n_queries, k), -1),
            np.zeros((n_queries, k)),
            np.zeros(n_queries, np.int64),
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index mapping each term to per-block entries, and each entry to its postings."""

    n_blocks: int
    term_offsets: np.ndarray
    entry_blocks: np.ndarray
    entry_maxima: np.ndarray
    entry_offsets: np.ndarray
    posting_lanes: np.ndarray
    posting_weights: np.ndarray

    @classmethod
    def build(cls, vectors: SparseRows, n_terms: int) -> "BlockMaxIndex":
        """Index all rows. Pruning is more effective when adjacent rows are similar."""
        term_order = np.argsort(vectors.terms, stable=True)
        terms = vectors.terms[term_order]
        weights = vectors.weights[term_order]
        blocks, lanes = np.divmod(vectors.owners[term_order], BLOCK_ROWS)
        starts, lengths = find_equal_runs(terms, blocks)
        return cls(
            n_blocks=-(-vectors.size // BLOCK_ROWS),
            term_offsets=lengths_to_offsets(
                np.bincount(terms[starts], minlength=n_terms)
            ),
            entry_blocks=blocks[starts],
            entry_maxima=np.maximum.reduceat(weights, starts),
            entry_offsets=lengths_to_offsets(lengths),
            posting_lanes=lanes,
            posting_weights=weights,
        )

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's top ``k`` rows by positive cosine. Ties go to the earlier row."""
        result = Neighbours.none(queries.size, k)
        entries_per_term = np.diff(self.term_offsets)
        entry_counts = np.bincount(
            queries.owners, entries_per_term[queries.terms], queries.size
        )
        active_queries = np.flatnonzero(entry_counts)
        costs = (
            BLOCK_ROWS * entry_counts[active_queries].astype(np.int64) + self.n_blocks
        )
        for batch in bounded_slices(costs, POSTINGS_PER_BATCH):
            batch_result = self._search(queries.take(active_queries[batch]), k)
            for column, values in zip(result, batch_result, strict=True):
                column[active_queries[batch]] = values
        return result

    def _search(self, queries: SparseRows, k: int) -> Neighbours:
        """Score (query, block) pairs in rounds, doubling the number considered each round."""
        counts = np.diff(self.term_offsets)[queries.terms]
        entries = concat_ranges(self.term_offsets[queries.terms], counts)
        pair_ids = (
            np.repeat(queries.owners, counts) * self.n_blocks
            + self.entry_blocks[entries]
        )
        weights = np.repeat(queries.weights, counts)
        term_bounds = weights * self.entry_maxima[entries]
        bounds = np.bincount(pair_ids, term_bounds, queries.size * self.n_blocks)
        bounds = bounds.reshape(queries.size, self.n_blocks)
        rounds = np.log2(np.argsort(np.argsort(-bounds)) + 1).astype(np.int8)

        rows, cosines, opened_blocks = Neighbours.none(queries.size, k)
        for round_index in range(rounds.max() + 1):
            should_score = (
                (rounds == round_index) & (bounds > 0) & (bounds >= cosines[:, -1:])
            )
            if not should_score.any():
                break
            selected = np.flatnonzero(should_score.ravel()[pair_ids])
            query_ids, blocks = np.nonzero(should_score)
            pair_indices = (np.cumsum(should_score) - 1)[pair_ids[selected]]
            scores = self._cosines(
                entries[selected], weights[selected], pair_indices, len(blocks)
            )
            pair, lane = np.nonzero((scores > 0) & (scores >= cosines[query_ids, -1:]))
            candidates = (
                query_ids[pair],
                blocks[pair] * BLOCK_ROWS + lane,
                scores[pair, lane],
            )
            rows, cosines = _merge_top_k(rows, cosines, *candidates)
            opened_blocks += should_score.sum(axis=1)
        return Neighbours(rows, cosines, opened_blocks)

    def _cosines(
        self,
        entries: np.ndarray,
        weights: np.ndarray,
        pair_indices: np.ndarray,
        n_pairs: int,
    ) -> np.ndarray:
        counts = self.entry_offsets[entries + 1] - self.entry_offsets[entries]
        postings = concat_ranges(self.entry_offsets[entries], counts)
        score_indices = (
            np.repeat(pair_indices * BLOCK_ROWS, counts) + self.posting_lanes[postings]
        )
        products = np.repeat(weights, counts) * self.posting_weights[postings]
        return np.bincount(score_indices, products, n_pairs * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )


def _merge_top_k(
    rows: np.ndarray,
    cosines: np.ndarray,
    query_ids: np.ndarray,
    candidate_rows: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's current top k."""
    n_queries, k = rows.shape
    query_ids = np.append(np.repeat(np.arange(n_queries), k), query_ids)
    rows = np.append(rows, candidate_rows)
    cosines = np.append(cosines, candidate_scores)
    order = np.lexsort((rows, -cosines, query_ids))
    top_k = order[lengths_to_offsets(np.bincount(query_ids))[:-1, None] + np.arange(k)]
    return rows[top_k], cosines[top_k]
