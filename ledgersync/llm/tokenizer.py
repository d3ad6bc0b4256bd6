"""Fast corpus-scale tokenization using a ``tokenizers`` file.

A byte-level BPE never merges across the space before a word or the punctuation after it. Texts are
split at those boundaries, each distinct chunk is encoded once, and the ids are concatenated. The
result is identical to encoding each text whole, which is the fallback for other tokenizer types.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgersync.llm import arrays

ID_TYPE = np.dtype("<u4")

# Limits of the per-worker chunk cache: entry count and bytes per chunk. It uses about 30 MB.
_MEMORY_CHUNKS = 690_000
_MEMORY_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 256
_WORDS_PER_BATCH = 64
# Characters before which a text may be split.
_BLANKS, _STOPS = " \n", ".,;:!?*#$%&"
# UTF-8 lead bytes that rule out whitespace. All non-ASCII whitespace starts with C2 or E1 to E3.
_VISIBLE_ASCII_BYTES = {*(ascii_letters + digits + punctuation).encode()}
_VISIBLE_ASCII_BYTES |= {*range(0xC3, 0xE1), *range(0xE4, 0xF5)}


def default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, file: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        Path(file or default_tokenizer_path()).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> "Encoder":
    """Return the worker's encoder, which is reused across tasks along with its chunk cache."""
    # Spark runs one task per core, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


class Encoder:
    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        config = json.loads(tokenizer_json)
        self._by_chunks = _is_plain_byte_level_bpe(config)
        self._known_chunks = self._known_ids = pa.array([], pa.binary())
        # A byte-level vocabulary encodes each byte as one character; added tokens are plain text.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        added_tokens = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        sizes |= {
            token_id: len(token.encode()) for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        # An added token ends the preceding segment, so whitespace before it is split differently.
        added_first_chars = {token[:1] for token in added_tokens.values()}
        self._is_visible = _build_byte_mask(
            _VISIBLE_ASCII_BYTES - {*"".join(added_first_chars).encode()}
        )
        letters = _get_letters_up_to_two_bytes()
        self._ends_letter = _build_byte_pair_mask(letters)
        self._word_pattern = f"^ ?[{''.join(sorted(letters - added_first_chars))}]+$"
        self._separator = (
            _find_separator_token(config["model"]) if self._by_chunks else None
        )
        merge_tokenizer = Tokenizer(tokenizer.model)
        merge_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._merge = partial(
            merge_tokenizer.encode_batch_fast, add_special_tokens=False
        )

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and token ids, adding ``end_id`` (and nothing else) after each text."""
        if self._by_chunks:
            offsets, ids = self._encode_by_chunks(texts)
        else:
            encodings = self._encode(texts.to_pylist())
            offsets = arrays.sizes_to_offsets([len(enc) for enc in encodings])
            ids = _flatten_token_ids(encodings)
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def _encode_by_chunks(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, data = arrays.utf8_bytes(texts)
        chunk_offsets = self._chunk_offsets(text_offsets, data)
        chunks = arrays.to_binaries(chunk_offsets, data).dictionary_encode()
        packed_ids = self._ids_of(chunks.dictionary)
        byte_offsets, ids = arrays.utf8_bytes(packed_ids.take(chunks.indices))
        offsets = (
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return offsets, ids.view(ID_TYPE)

    def _chunk_offsets(self, text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the offsets of text boundaries and of splits the tokenizer is guaranteed to make.

        These splits occur before a space or line feed adjacent to a visible character, between a
        line feed and a visible character, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        delim_idx = (
            np.flatnonzero(
                _build_byte_mask((_BLANKS + _STOPS).encode()).take(data[1:-1])
            )
            + 1
        )
        prev_bytes = data[delim_idx - 1]
        delims = data[delim_idx]
        next_idx = delim_idx + 1
        next_visible = self._is_visible.take(data[next_idx]) & ~is_boundary[next_idx]
        is_space_split = (
            next_visible | self._is_visible.take(prev_bytes)
        ) & _build_byte_mask(_BLANKS.encode()).take(delims)
        ends_word = self._ends_letter.take(
            data[delim_idx - 2].astype(np.uint16) << 8 | prev_bytes
        )
        is_boundary[delim_idx[is_space_split | ends_word]] = True
        is_boundary[next_idx[next_visible & (delims == ord("\n"))]] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of distinct chunks, using the cache where possible."""
        # Arrow builds a hash table from the second argument, so pass the shorter array there.
        match_idx = pc.index_in(self._known_chunks, chunks)
        hits = match_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        texts = chunks.take(misses).cast(pa.string())
        is_word = np.asarray(pc.match_substring_regex(texts, self._word_pattern))
        id_arrays = [
            self._known_ids.filter(match_idx.is_valid()),
            self._encode_words(texts.filter(is_word)),
            self._encode_chunks(texts.filter(~is_word)),
        ]
        order = np.empty(len(chunks), np.int64)
        order[np.concatenate([hits, misses[is_word], misses[~is_word]])] = np.arange(
            len(chunks)
        )
        packed_ids = pa.concat_arrays(id_arrays).take(order)
        self._remember(chunks, packed_ids, is_unused=match_idx.is_null())
        return packed_ids

    def _remember(
        self, chunks: pa.Array, packed_ids: pa.Array, is_unused: pa.Array
    ) -> None:
        """Put short chunks at the front of the cache, evicting the least recently used if full."""
        is_cacheable = pc.less_equal(pc.binary_length(chunks), _MEMORY_CHUNK_BYTES)
        self._known_chunks, self._known_ids = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(is_unused)])[
                :_MEMORY_CHUNKS
            ]
            for current, cached in [
                (chunks, self._known_chunks),
                (packed_ids, self._known_ids),
            ]
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode single words at half the cost of `_encode_chunks` by skipping the regex split.

        The words go directly to the BPE model, joined by a separator byte that is never merged.
        """
        if self._separator is None:
            return self._encode_chunks(words)
        separator, separator_id = self._separator
        joined_batches = map(separator.join, _iter_batches(words, _WORDS_PER_BATCH))
        ids = _flatten_token_ids(self._merge([batch])[0] for batch in joined_batches)
        return self._packed(words, ids[ids != separator_id])

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        batches = _iter_batches(chunks, _CHUNKS_PER_CALL)
        ids = _flatten_token_ids(
            self._encode([batch], is_pretokenized=True)[0] for batch in batches
        )
        return self._packed(chunks, ids)

    def _packed(self, chunks: pa.StringArray, ids: np.ndarray) -> pa.BinaryArray:
        # A chunk's ids end where the cumulative byte lengths of the tokens and the chunks match.
        token_offsets = arrays.sizes_to_offsets(self._token_bytes[ids])
        chunk_offsets = arrays.sizes_to_offsets(pc.binary_length(chunks).to_numpy())
        return arrays.to_binaries(np.searchsorted(token_offsets, chunk_offsets), ids)


def _flatten_token_ids(encodings: Iterable[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )


def _iter_batches(chunks: pa.StringArray, size: int) -> Iterator[list[str]]:
    texts = chunks.to_numpy(zero_copy_only=False).tolist()
    return (texts[start : start + size] for start in range(0, len(texts), size))


def _build_byte_mask(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _build_byte_pair_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a mask of the byte pairs that end in one of the given one- or two-byte characters."""
    mask = np.zeros((256, 256), bool)
    for *first, last in map(str.encode, characters):
        mask[first or slice(None), last] = True
    return mask.ravel()


def _get_letters_up_to_two_bytes() -> set[str]:
    """Return one- and two-byte letters, per the Unicode version of ``tokenizers``, not Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return {
        char for char in map(chr, range(0x800)) if len(pre_tokenize(f"a{char}")) == 1
    }


def _find_separator_token(model: dict) -> tuple[str, int] | None:
    """Return a control character that the byte-level BPE never merges and its id, or None."""
    if model.get("ignore_merges"):
        # This model looks up whole words before merging, so words must be passed individually.
        return None
    merged_chars = set("".join(token for token in model["vocab"] if len(token) > 1))
    # The vocabulary maps control bytes to characters starting at U+0100.
    unmerged_bytes = (byte for byte in range(32) if chr(256 + byte) not in merged_chars)
    return next(
        ((chr(byte), model["vocab"][chr(256 + byte)]) for byte in unmerged_bytes), None
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose output is unaffected by chunking."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            set(_BLANKS + _STOPS) & set(token["content"])
            or any(map(token.get, context_flags))
            for token in config["added_tokens"]
        )
    )
