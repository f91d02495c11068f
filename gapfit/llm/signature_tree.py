"""Find similar pairs among the token sets of one tile by traversing two signature trees."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gapfit.llm.arrays import Ragged

FANOUT = 4
BITS_PER_TOKEN = 8
# Bounds for node pairs are computed in chunks of this many 64-bit bitmap words.
_CHUNK_WORDS = 1 << 16
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FANOUT**2), FANOUT)


class Level(NamedTuple):
    """One level of a signature tree. Node `i` has up to `FANOUT` children, from ``i * FANOUT``.

    Each node stores the OR of its sets' token bitmaps, their minimum and maximum sizes, and
    ``hidden``, the maximum number of tokens that any one set loses to bit collisions.
    """

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Aggregate these nodes into the parent level."""
        child_offsets = np.arange(0, len(self.bitmap), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmap, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
            np.maximum.reduceat(self.hidden, child_offsets),
        )

    def take(self, indices: np.ndarray) -> "Level":
        """Return the nodes at `indices`, in that order."""
        return Level(*(field[indices] for field in self))


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def build_leaves(sets: Ragged) -> Level:
    """Build one leaf per set. Tokens unique to one set cannot overlap, so they get no bit."""
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_ids = np.cumsum(token_counts > 1)
    is_shared = token_counts[token_ids] > 1
    width = 64 * (
        min(shared_ids[-1], BITS_PER_TOKEN * len(token_ids) // len(sets)) // 64 + 1
    )
    set_indices = sets.owners[is_shared]
    bits = np.zeros((len(sets), width), bool)
    bits[set_indices, shared_ids[token_ids[is_shared]] % width] = True
    bitmap = np.packbits(bits, axis=1).view(np.uint64)
    collisions = np.bincount(set_indices, minlength=len(sets)) - _count_bits(bitmap)
    return Level(bitmap, sets.sizes, sets.sizes, collisions)


def may_reach_threshold(left: Level, right: Level, threshold_pct: int) -> np.ndarray:
    """Return whether each node pair's Jaccard upper bound is at least `threshold_pct`."""
    overlap = _count_bits(left.bitmap & right.bitmap) + np.minimum(
        left.hidden, right.hidden
    )
    overlap = np.minimum(overlap, np.minimum(left.largest, right.largest))
    union = (
        np.maximum(left.smallest, overlap)
        + np.maximum(right.smallest, overlap)
        - overlap
    )
    return 100 * overlap >= threshold_pct * union


def find_candidate_pairs(
    sets: Ragged, sides: np.ndarray, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield arrays of the candidate set pairs that remain after pruning, each pair once.

    The sets must be sorted and non-empty. Side -1 is paired with side 1, and side 0 with itself.
    """
    # Group sets with similar sizes and the same minimum token to keep the node bounds tight.
    order = np.lexsort(
        (sets.values[sets.offsets[:-1]], np.log2(sets.sizes).astype(int))
    )
    left_sets = order[sides[order] <= 0]
    right_sets = order[sides[order] >= 0]
    if not len(left_sets) or not len(right_sets):
        return
    leaves = build_leaves(sets)
    levels = [(leaves.take(left_sets), leaves.take(right_sets))]
    while max(len(level.bitmap) for level in levels[-1]) > FANOUT:
        levels.append(tuple(level.parents() for level in levels[-1]))

    is_self_join = not sides.any()
    chunk_size = max(1, _CHUNK_WORDS // (leaves.bitmap.shape[1] * FANOUT**2))
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_parents, right_parents = stack.pop()
        left_level, right_level = levels[height]
        left = (left_parents[:, None] * FANOUT + _LEFT_CHILD).ravel()
        right = (right_parents[:, None] * FANOUT + _RIGHT_CHILD).ravel()
        is_candidate = (left < len(left_level.bitmap)) & (
            right < len(right_level.bitmap)
        )
        if is_self_join:
            is_candidate &= left <= right if height else left < right
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = may_reach_threshold(
            left_level.take(left), right_level.take(right), threshold_pct
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if height == 0:
            yield np.column_stack([left_sets[left], right_sets[right]])
        else:
            for i in range(0, len(left), chunk_size):
                stack.append(
                    (height - 1, left[i : i + chunk_size], right[i : i + chunk_size])
                )


def _verify_similarity(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> float:
    """Return the exact Jaccard similarity of two sorted sets, or 0 if below `threshold_pct`."""
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    union = len(left) + len(right) - overlap
    return overlap / union if 100 * overlap >= threshold_pct * union else 0.0


def all_links(
    sets: Ragged, sides: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set pairs that meet `threshold_pct`, and their Jaccard similarities."""
    pairs = np.concatenate(
        [np.empty((0, 2), int), *find_candidate_pairs(sets, sides, threshold_pct)]
    )
    similarities = np.array(
        [_verify_similarity(sets[a], sets[b], threshold_pct) for a, b in pairs], float
    )
    return pairs[similarities > 0], similarities[similarities > 0]


def label_components(
    sets: Ragged, sides: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the smallest label in each set's component, skipping already connected pairs."""
    labels = labels.copy()
    for pairs in find_candidate_pairs(sets, sides, threshold_pct):
        for a, b in pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]].tolist():
            if labels[a] != labels[b] and _verify_similarity(
                sets[a], sets[b], threshold_pct
            ):
                lower, higher = sorted((labels[a], labels[b]))
                labels[labels == higher] = lower
        if (labels == labels[0]).all():
            break
    return labels
