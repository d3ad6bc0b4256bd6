"""Prefix filtering with token-combination signatures: similar sets always share a signature.

Based on the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). Tokens are assigned to classes by frequency. A signature takes one token in the rarest
class, two in the next, three in the next, so common phrases alone generate few candidate pairs.
Each class is hash-partitioned into groups, and only tokens in the same group are combined. The
number of groups grows with set size, which keeps the signature count linear in a set's size.

Why there are no false negatives: scan two similar sets, rarest token first, up to the first token
that completes a combination in both. Such a token exists by the pigeonhole principle, as there are
too few groups to hold the whole overlap with k - 1 tokens each. Before that point, every token
after the first k - 1 in its group implies one token missing from the other set. The threshold
bounds how many can be missing, and the prefix is extended until it covers that many.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil, factorial

import numpy as np
import pyarrow as pa

from ledgersync.llm import arrays
from ledgersync.llm.shingles import frequency_rank
from ledgersync.llm.tasks import Columns

# ``max_partner`` is the maximum size of a matching set if this is the first shared signature.
# ``typicality`` is a set's mean token rank, which peaks at the centre of a near-duplicate cluster.
# ``parities`` is a parity bitmap of the shared tokens; ``unshared`` counts the remaining tokens.
SCHEMA = (
    "signature bigint, row bigint, size bigint, max_partner bigint, typicality float, "
    "unshared bigint, parities array<bigint>"
)
PARITY_WORDS = 8
_MAX_SIGNATURES_PER_TOKEN = 4


def signatures(
    threshold: Fraction, class_bounds: Sequence[int], blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield signature index entries for the output of `shingles.shared_token_sets`.

    A pair is matched at the level of its smaller set, floor(log2(size)), so each set is indexed at
    its own level and at every level a smaller match could have. A low threshold produces long
    prefixes, so classes that would generate too many combinations are merged.
    """
    while (
        _signatures_per_token(len(class_bounds) + 1, threshold)
        > _MAX_SIGNATURES_PER_TOKEN
    ):
        class_bounds = class_bounds[:-1]
    for sets in blocks:
        sizes = sets["size"].to_numpy()
        min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
        for level in range(int(sizes.max()).bit_length()):
            in_level = (sizes >= 1 << level) & (min_match_sizes < 2 << level)
            if in_level.any():
                yield _index_level(
                    sets.filter(in_level), level, threshold, class_bounds
                )


def _signatures_per_token(n_classes: int, threshold: Fraction) -> Fraction:
    """Estimate the worst case: a level's largest set with all of its tokens in the last class."""
    group_size = max(1, n_classes * (n_classes - 1) / threshold**2)
    prefix_length = (1 - threshold) * group_size + n_classes - 1
    return prefix_length**n_classes / factorial(n_classes) / group_size


def _index_level(
    sets: pa.RecordBatch, level: int, threshold: Fraction, class_bounds: Sequence[int]
) -> Columns:
    offsets = arrays.list_offsets(sets["tokens"])
    sizes = sets["size"].to_numpy()
    tokens = arrays.list_values(sets["tokens"])
    ranks = arrays.list_values(sets["ranks"])
    set_idx = arrays.parent_indices(offsets)
    n_required, groups = _classify(
        tokens, ranks, ceil(threshold * 2**level), class_bounds
    )

    # Sort by set and group. The stable sort keeps tokens rarest first within each group.
    group_keys = set_idx * (groups.max() + 1) + groups
    order = np.argsort(group_keys, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    n_preceding = arrays.positions_in_list(arrays.run_offsets(group_keys[order]))[
        inverse_order
    ]

    can_combine = n_preceding >= n_required
    cum_misses = arrays.sizes_to_offsets(can_combine)
    max_overlap = np.diff(offsets)[set_idx] - (
        cum_misses[:-1] - cum_misses[offsets[set_idx]]
    )
    numerator, denominator = threshold.as_integer_ratio()
    ends = np.flatnonzero(
        can_combine & (max_overlap * denominator >= sizes[set_idx] * numerator)
    )
    end_idx, sums = _combine(
        tokens[order], inverse_order[ends], n_preceding[ends], n_required[ends]
    )
    ends, set_idx = ends[end_idx], set_idx[ends[end_idx]]
    return {
        "signature": sums + level,
        "row": sets["row"].take(set_idx),
        "size": sizes[set_idx],
        "max_partner": max_overlap[ends] * (numerator + denominator) // numerator
        - sizes[set_idx],
        "typicality": (arrays.list_sums(offsets, ranks) / sizes).astype(np.float32)[
            set_idx
        ],
        "unshared": (sizes - np.diff(offsets))[set_idx],
        "parities": _parity_bitmaps(offsets, tokens).take(set_idx),
    }


def _parity_bitmaps(offsets: np.ndarray, tokens: np.ndarray) -> pa.FixedSizeListArray:
    """Build an XOR bitmap per set for the bitmap filter of Sandes et al. (2020).

    Each token flips one bit, so Hamming distance is a lower bound on the number of differing tokens.
    """
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.int64)
    indices = arrays.parent_indices(offsets), (tokens >> 38) % PARITY_WORDS
    np.bitwise_xor.at(bitmaps, indices, 1 << (tokens >> 32) % 64)
    return pa.FixedSizeListArray.from_arrays(bitmaps.ravel(), PARITY_WORDS)


def _classify(
    tokens: np.ndarray, ranks: np.ndarray, min_overlap: int, class_bounds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of additional tokens each token needs for a signature, and its group."""
    n_classes = len(class_bounds) + 1
    groups_per_class = (min_overlap - 1) // max(1, sum(range(n_classes)))
    if not groups_per_class:
        # Sets this small may share too few tokens for a combination, so use single tokens.
        return np.zeros_like(tokens), np.zeros_like(tokens)
    classes = np.searchsorted(
        frequency_rank(np.array(class_bounds)), ranks, side="right"
    )
    return classes, classes * groups_per_class + tokens % groups_per_class


def _combine(
    tokens: np.ndarray,
    ends: np.ndarray,
    n_preceding: np.ndarray,
    n_required: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each end token with every choice of ``n_required`` of its ``n_preceding`` tokens.

    Returns each combination's index into ``ends`` and the sum of its tokens.
    """
    end_idx = [np.empty(0, np.intp)]
    sums = [np.empty(0, np.int64)]
    for count in np.unique(n_required):
        for n_available in np.unique(n_preceding[n_required == count]):
            selected = np.flatnonzero(
                (n_required == count) & (n_preceding == n_available)
            )
            lags = np.array(
                [
                    (0, *combo)
                    for combo in combinations(range(1, n_available + 1), count)
                ]
            )
            end_idx.append(np.repeat(selected, len(lags)))
            sums.append(tokens[ends[selected, None, None] - lags].sum(axis=2).ravel())
    return np.concatenate(end_idx), np.concatenate(sums)
