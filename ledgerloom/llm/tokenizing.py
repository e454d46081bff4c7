"""Common interface for Hugging Face (`.json`) and SentencePiece (`.model`) tokenizers.

No BOS, EOS or other special tokens are added, and truncation and padding are disabled. Special
token strings inside a text follow the library's default behavior. The tokenizer file must be at the
same path on every executor.
"""

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ledgerloom.llm.arrays import (
    to_binary_array,
    build_byte_mask,
    flatten,
    hash_binary_values,
    lengths_to_offsets,
)
from ledgerloom.llm.corpus import rebatch

TOKEN_ID_DTYPE = "<u4"

_REMEMBERED_WORDS = 500_000
_WORDS_PER_TEXT = 128

# ASCII control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        chain.from_iterable(encoded), TOKEN_ID_DTYPE
    ), lengths_to_offsets(list(map(len, encoded)))


def _encode_texts(
    backend: tokenizers.Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = backend.encode_batch_fast(texts, add_special_tokens=False)
    return _flatten_token_ids([encoding.ids for encoding in encodings])


class _WordTokenCache:
    """Cache of token ids per word. This is safe because byte-level BPE never merges across words."""

    def __init__(self, backend: tokenizers.Tokenizer) -> None:
        self._library = backend
        special = {
            i: t.content.encode() for i, t in backend.get_added_tokens_decoder().items()
        }
        self._begins_word = ~build_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(s[0] for s in special.values())
        )
        self._bytes_of_id = np.array(
            [
                len(special.get(i) or backend.id_to_token(i))
                for i in range(backend.get_vocab_size())
            ]
        )
        # A record batch with a sorted index of word hashes uses a quarter of the memory of a dict.
        self._known = pa.record_batch({"word": [b""], "ids": [b""]})
        self._hashes = hash_binary_values(self._known["word"])
        self._rows = np.zeros(1, dtype=np.int32)

    @staticmethod
    def suits(backend: tokenizers.Tokenizer) -> bool:
        """Return whether the tokenizer splits text using only the byte-level regex."""
        pre_tokenizer = backend.pre_tokenizer
        return (
            backend.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                backend.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                t.lstrip or t.rstrip or t.single_word or re.search(r"[\s.,]", t.content)
                for t in backend.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flatten(texts)
        boundaries = self._word_borders(data, byte_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary)
        ids, offsets = flatten(encoded.take(words.indices), TOKEN_ID_DTYPE)
        return ids, offsets[np.searchsorted(boundaries, byte_offsets)]

    def _word_borders(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the byte-level regex splits regardless of surrounding text.

        These are before the last space preceding a word, between an ASCII letter and a period or
        comma, and between a printable ASCII character and a line feed.
        """
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        left, right = data[:-1], data[1:]
        after_letter = ((left | 32) >= ord("a")) & ((left | 32) <= ord("z"))
        is_boundary[1:-1] = after_letter & ((right == ord(".")) | (right == ord(",")))
        is_boundary[1:-1] |= (left > 32) & (left < 127) & (right == ord("\n"))
        spaces = np.flatnonzero(left == 32)
        is_boundary[spaces] = self._begins_word[right[spaces]]
        is_boundary[byte_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each distinct word's token ids as a binary value, encoding and caching misses."""
        hashes = hash_binary_values(words)
        order = np.argsort(hashes)
        positions = np.empty(len(words), dtype=int)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        cached = self._known.take(self._rows.take(positions, mode="clip"))
        is_miss = pc.not_equal(cached["word"], words)
        new_words = words.filter(is_miss)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._learn(new_words)}
        )
        self._remember(new_entries, hashes[np.asarray(is_miss, dtype=bool)])
        return pc.replace_with_mask(cached["ids"], is_miss, new_entries["ids"])

    def _remember(self, new_entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known.slice(0, _REMEMBERED_WORDS * 3 // 4)
            is_retained = self._rows < len(self._known)
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, len(self._known) + order)
        self._known = pa.concat_batches([self._known, new_entries])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words, concatenating them where a leading space guarantees a split."""
        data, offsets = flatten(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == 32) & (np.diff(offsets) > 1)
        can_concat &= self._begins_word[data.take(starts + 1, mode="clip")]
        can_concat[::_WORDS_PER_TEXT] = False
        texts = to_binary_array(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        ids, _ = _encode_texts(self._library, texts.to_pylist())
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._bytes_of_id[ids]), offsets)
        )


class JsonTokenizer:
    """Wrapper around a Hugging Face `tokenizers.Tokenizer`."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._memo = (
            _WordTokenCache(self._library)
            if _WordTokenCache.suits(self._library)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._memo:
            return self._memo.encode(texts)
        return _encode_texts(self._library, texts.to_pylist())

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids of a text and the code point range of each token."""
        encoding = self._library.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.offsets

    def spellings(self) -> list[str]:
        """Return the decoded text of every token in the vocabulary."""
        ids = [[i] for i in range(self._library.get_vocab_size())]
        return self._library.decode_batch(ids, skip_special_tokens=False)


class SentencePieceTokenizer:
    """Wrapper around a SentencePiece model."""

    def __init__(self, path: str) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return _flatten_token_ids(
            self._library.encode(texts.to_pylist(), num_threads=1)
        )

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids of a text and the code point range of each token."""
        encoding = self._library.encode(text, return_type="offset_mapping")
        return encoding["ids"], encoding["offsets"]

    def spellings(self) -> list[str]:
        """Return the decoded text of every token in the vocabulary (empty for the unknown token)."""
        backend = self._library
        ids = [
            [] if backend.is_unknown(i) else [i] for i in range(backend.vocab_size())
        ]
        return [backend.decode(piece_ids) if piece_ids else "" for piece_ids in ids]


@cache
def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from a file, caching it per process."""
    return (
        SentencePieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
    )


def encode_documents(
    path: str, docs: pa.RecordBatch, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each row's `text`, append `end_id`, and return the concatenated ids and offsets."""
    ids, lengths = [], []
    for batch in rebatch([docs]):
        batch_ids, offsets = load_tokenizer(path).encode(batch["text"])
        ids.append(np.insert(batch_ids, offsets[1:], end_id))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
