"""Vectorised operations on batches of texts that avoid Python loops over bytes or words."""

import copy
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(byte_values)] = True
    return table


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def flatten(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated data and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of `flatten`."""
    byte_offsets = (offsets * content.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the ranges `[start, end)`."""
    deltas = np.zeros(size + 1, dtype=np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def mix(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each unsigned 64-bit sequence hash with one more value."""
    mixed = (hashes ^ values.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated values, including their first occurrences."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), dtype=bool)
    mask[order[match_indices]] = mask[order[match_indices + 1]] = True
    return mask


class Words:
    """A batch of texts tokenised into words on ASCII whitespace.

    Attributes:
        data, byte_offsets: The concatenated text bytes and the byte offset of each text.
        starts, ends: The byte range of each word.
        offsets, counts: The word offset and word count of each text.
        owners: The index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, byte_offsets = flatten(texts)
        self.in_word = ~is_space(self.data)
        is_boundary = np.zeros(len(self.data) + 1, dtype=bool)
        is_boundary[1:-1] = self.in_word[1:] != self.in_word[:-1]
        is_boundary[byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_word) + 1
        self._group(byte_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, stable across batches."""
        words = to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return hash_binary_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def count_characters(self) -> np.ndarray:
        """Count the code points in each text, excluding ASCII whitespace."""
        word_bytes = segment_sums(self.ends - self.starts, self.offsets)
        return word_bytes - self.count_bytes(_CONTINUATION_BYTES)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of `byte_values`."""
        mask = self.data.tobytes().translate(build_byte_mask(byte_values).tobytes())
        match_indices = np.flatnonzero(np.frombuffer(mask, dtype=bool))
        return np.diff(np.searchsorted(match_indices, self.byte_offsets))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every word n-gram within each text."""
        starts = concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))
        hashes = np.zeros(max(len(self.starts) - n + 1, 0), dtype=np.uint64)
        for shift in range(n):
            hashes = mix(hashes, self.hashes[shift : shift + len(hashes)])
        return starts, hashes[starts]

    def count_repeated(self, n: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram that repeats within that text."""
        starts, hashes = self.windows(n)
        dup_starts = starts[is_duplicated(mix(hashes, self.owners[starts]))]
        return segment_sums(
            ranges_to_mask(dup_starts, dup_starts + n, len(self.starts)), self.offsets
        )

    def count_echoes(self) -> np.ndarray:
        """Count the words in each text that repeat the preceding word."""
        is_repeat = (self.hashes[1:] == self.hashes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return np.bincount(self.owners[1:][is_repeat], minlength=len(self.counts))

    def regrouped(self, byte_offsets: np.ndarray) -> "Words":
        """Return a copy grouped by new text boundaries, which must not fall inside a word."""
        result = copy.copy(self)
        result.hashes = self.hashes
        result._group(byte_offsets)
        return result

    def _group(self, byte_offsets: np.ndarray) -> None:
        self.byte_offsets = byte_offsets
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_segment_ids(self.offsets)


class Lines:
    """A batch of texts split into lines on line feeds. An empty text yields one empty line.

    Attributes:
        texts, words: The lines as strings, and their words.
        offsets: The line offset of each text.
        repeated: A mask of non-blank lines that duplicate an earlier line in the same text.
    """

    def __init__(self, texts: pa.Array, words: Words) -> None:
        split = pc.split_pattern(texts, "\n")
        self.texts = split.flatten()
        self.offsets = lengths_to_offsets(pc.list_value_length(split).to_numpy())
        line_starts = np.flatnonzero(words.data == ord("\n")) + 1
        self.words = words.regrouped(
            np.sort(np.concatenate([words.byte_offsets, line_starts]))
        )

        codes = self.texts.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(
            offsets_to_segment_ids(self.offsets) * len(codes) + codes, return_index=True
        )
        self.repeated = self.words.counts > 0
        self.repeated[first_indices] = False
