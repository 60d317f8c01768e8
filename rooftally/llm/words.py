"""Vectorised byte-level and word-level tokenisation of text batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rooftally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    flatten,
    mix64,
    sizes_to_part_ids,
    unflatten,
)

# Lookup tables indicating which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTER_OR_DIGIT = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
LETTER = bytes(value > 127 or bytes([value]).isalpha() for value in range(256))

# Hashing is vectorised for words up to this many bytes; longer words are hashed individually.
SHORT_WORD_BYTES = 32


class ByteTokens:
    """Byte-level tokens, indexed across the whole batch. ``bounds`` holds the row offsets."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten(texts)
        self.bounds = self.byte_bounds

    def byte_at(self, row_indices: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return each token's start offset in ``data``.

        The index one past a row's last token maps to the end of that row.
        """
        return token_indices

    def codes(self) -> np.ndarray:
        """Return small integer codes that uniquely identify token values within this batch."""
        return self.data

    def hashes(self) -> np.ndarray:
        """Return unsigned token hashes that are stable across batches."""
        return self.data


class WordTokens:
    """Like ``ByteTokens``, but each token is a maximal run of bytes allowed by ``word_bytes``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self.data, self.byte_bounds = flatten(texts)
        self._inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._inside[1:] & self._inside[:-1]
        is_continuation[self.byte_bounds] = False
        self._starts = np.flatnonzero(self._inside & ~is_continuation[:-1])
        self._sizes = (
            np.flatnonzero(self._inside & ~is_continuation[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, self.byte_bounds)

    def byte_at(self, row_indices: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        starts = np.append(self._starts, len(self.data))
        return np.minimum(starts[token_indices], self.byte_bounds[row_indices + 1])

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return sizes_to_part_ids(np.diff(self.bounds))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = unflatten(
            self.data[self._inside], sizes_to_bounds(self._sizes)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def codes(self) -> np.ndarray:
        return self.encode()[0]

    def hashes(self) -> np.ndarray:
        starts, sizes = self._starts, self._sizes
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        hashes = sizes.astype(np.uint64) * GOLDEN_GAMMA
        for offset in range(0, SHORT_WORD_BYTES, 8):
            index = np.flatnonzero(sizes > offset) if offset else slice(None)
            excess_bits = (8 * np.maximum(offset + 8 - sizes[index], 0)).astype(
                np.uint64
            )
            hashes[index] = mix64(
                hashes[index] ^ (uint64_view[starts[index] + offset] << excess_bits)
            )
        for index in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + sizes[index]]
            )
        return hashes


def tokenize_words(texts: pa.Array, word_bytes: bytes = LETTER_OR_DIGIT) -> WordTokens:
    """Split valid UTF-8 texts into lowercase words, dropping Unicode punctuation and symbols."""
    non_ascii_separator = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
    return WordTokens(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_ascii_separator, " "),
        word_bytes,
    )
