"""Vectorized NumPy helpers for ragged arrays, stored as flat values plus list start offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Smallest values whose varint encoding (7 bits per byte) needs 2 bytes, 3 bytes, and so on.
_WIDTH_BOUNDS = 1 << np.arange(7, 64, 7, dtype=np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Processing each distinct word once is much cheaper than processing every occurrence.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        filter_offsets(list_offsets(tokens), is_word),
        codes[is_word],
        encoded.dictionary,
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes. The input must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def filter_offsets(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the offsets after filtering the values by the boolean ``mask``."""
    return sizes_to_offsets(mask)[offsets]


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def list_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.uint32)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_keys``, and the matching key indices."""
    indices = np.searchsorted(sorted_keys, values)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return found, indices[found]


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array holding the raw bytes of each list of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def delta_encode(lists: pa.ListArray) -> pa.BinaryArray:
    """Delta-encode lists of 64-bit integers as zigzag varints, so small deltas take one byte.

    Zigzag encoding stores the sign in the lowest bit. Each delta is written seven bits at a time,
    least significant first, with the high bit of each byte as the continuation flag.
    """
    offsets = list_offsets(lists)
    values = list_values(lists)
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    widths = 1 + np.searchsorted(_WIDTH_BOUNDS, zigzag, side="right")
    byte_offsets = sizes_to_offsets(widths)
    data = (
        np.repeat(zigzag, widths) >> 7 * positions_in_list(byte_offsets).view(np.uint64)
    ).astype(np.uint8)
    data |= 0x80
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binaries(byte_offsets[offsets], data)


def delta_decode(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `delta_encode` into a flat array of all list values."""
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    zigzag = list_sums(
        byte_offsets,
        (data & 0x7F) << 7 * positions_in_list(byte_offsets).view(np.uint64),
    )
    prefix_sums = sizes_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    offsets = np.searchsorted(
        byte_offsets, sizes_to_offsets(pc.binary_length(encoded).to_numpy())
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
