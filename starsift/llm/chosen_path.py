"""Per-task logic for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import parent_indices, concat_ranges, find_run_offsets
from starsift.llm.words import NON_SPACE, Hashes, chain, hash_words, mix64, shingles

# Number of shared shingles (incidence matrix columns) per matrix multiplication.
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ChosenPath:
    """Links texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Each text gets a MinHash signature of ``n_tokens`` tokens. A tree node selects ``100 / percent``
    signature positions on average, and has a child for each token its texts have at those
    positions. A pair at the threshold therefore shares one node per level in expectation, while
    less similar pairs eventually share none. Node sizes are counted every ``levels_per_pass``
    levels, at most ``passes`` times, and nodes stop branching at ``leaf_size`` texts. The number of
    trees is chosen so that a pair exactly at the threshold shares a node at the deepest level with
    probability ``recall``.
    """

    width: int = 5
    percent: int = 80
    recall: float = 0.999
    n_tokens: int = 128
    leaf_size: int = 1024
    levels_per_pass: int = 4
    passes: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must be 1 to 100, and recall between 0 and 1")

    @property
    def n_trees(self) -> int:
        """Trees needed for ``recall``, given a pair's branching-process survival probability."""
        (min_branches, p_extra), p_survival = divmod(100 / self.percent, 1), 1.0
        for _ in range(self.levels_per_pass * self.passes):
            p_extinct = 1 - p_survival * self.percent / 100
            p_survival = 1 - p_extinct**min_branches * (
                1 - p_extra + p_extra * p_extinct
            )
        return (
            1
            if p_survival == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - p_survival))
        )

    def shingles(self, texts: pa.Array) -> Hashes:
        return shingles(hash_words(pc.ascii_lower(texts), NON_SPACE), self.width)

    def minwise_tokens(self, hashes: Hashes) -> np.ndarray:
        """Return one MinHash signature row per text, using ``n_tokens`` permutations."""
        signatures = np.zeros((self.n_tokens, len(hashes.sizes)), np.uint32)
        non_empty = hashes.sizes > 0
        values = hashes.values.astype(np.uint32)
        starts = hashes.bounds[:-1][non_empty]
        seeds = mix64(np.arange(1, self.n_tokens + 1, dtype=np.uint64)).view(np.uint32)
        for row, (mask, factor) in zip(signatures, seeds.reshape(-1, 2)):
            row[non_empty] = np.minimum.reduceat(
                (values ^ mask) * (factor | np.uint32(1)), starts
            )
        return signatures.T.copy()

    def descend(
        self, nodes: np.ndarray, text_indices: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (node, ``signatures`` row index) pairs down the tree by one pass."""
        min_branches, p_extra = divmod(100 / self.percent, 1)
        for _ in range(self.levels_per_pass):
            n_branches = int(min_branches) + (mix64(nodes) < p_extra * 2.0**64)
            branch_ids = concat_ranges(np.ones_like(n_branches), n_branches).astype(
                np.uint64
            )
            branch_hashes = chain(np.repeat(nodes, n_branches), branch_ids)
            positions = (branch_hashes % np.uint64(self.n_tokens)).astype(np.intp)
            text_indices = np.repeat(text_indices, n_branches)
            nodes = chain(branch_hashes, signatures[text_indices, positions])
        return nodes, text_indices

    def link(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compare all pairs exactly; return the lowest index in each set's connected component."""
        sizes = np.array([len(s) for s in sets])
        intersections = overlaps(sets)
        # Equivalent to 100 * intersection >= percent * union, without a second count matrix.
        scaled_sizes = self.percent * sizes
        adjacency = (100 + self.percent) * intersections - scaled_sizes >= scaled_sizes[
            :, None
        ]
        np.fill_diagonal(adjacency, False)
        roots = np.arange(len(sets))
        unvisited = adjacency.any(axis=1)
        while unvisited.any():
            frontier = np.array([root := unvisited.argmax()])
            while len(frontier):
                roots[frontier], unvisited[frontier] = root, False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        return roots


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes via incidence matrix products (off-diagonal only)."""
    rows = parent_indices([len(s) for s in sets])
    columns = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(columns) > 1
    shared_indices = np.flatnonzero(is_shared[columns])
    shared_indices = shared_indices[np.argsort(columns[shared_indices], kind="stable")]
    rows = rows[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_indices]]
    intersections = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(find_run_offsets(columns // _COLUMN_BATCH_SIZE)):
        set_indices, batch_rows = np.unique(rows[start:end], return_inverse=True)
        batch_columns = columns[start:end] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(set_indices), batch_columns[-1] + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        intersections[np.ix_(set_indices, set_indices)] += incidence @ incidence.T
    return intersections
