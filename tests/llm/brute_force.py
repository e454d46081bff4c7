"""Brute-force reference implementations of the corpus queries over `(doc_id, text)` records."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from ledgerloom.llm.queries import TOKENIZER
from ledgerloom.llm.tokenizing import get_tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def runs(items, ngram_size):
    return [
        tuple(items[n : n + ngram_size]) for n in range(len(items) - ngram_size + 1)
    ]


def min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@cache
def _load_tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


@cache
def token_ids(text):
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


def token_counts(records):
    for doc_id, text in records:
        count = len(token_ids(text))
        yield doc_id, len((text or "").encode()), count, count > 1024


def near_duplicates(records):
    shingle_sets = []
    for _, text in records:
        words = WORD_PATTERN.findall(lower(text))
        shingle_sets.append(
            set(map(hash, runs(words, min(5, len(words))))) if words else set()
        )
    components = [{n} for n in range(len(records))]
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        is_candidate = a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        if is_candidate and 100 * (overlap := len(a & b)) >= 75 * (
            len(a) + len(b) - overlap
        ):
            merged = components[m] | components[n]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, component in zip(records, shingle_sets, components):
        component_id = min_doc_id(records[member][0] for member in component)
        yield doc_id, len(shingles), component_id, doc_id == component_id, len(
            component
        )


def quality_verdicts(records):
    for doc_id, text in records:
        words = WORD_PATTERN.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
        ngram_counts = Counter(runs(words, 8))
        repeated_positions = {
            n + k
            for n, ngram in enumerate(runs(words, 8))
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
        )


def mark_duplicate_bytes(records, length):
    """Yield each text's bytes and a mask of those covered by a repeated `length`-byte window."""
    texts = [(text or "").encode() for _, text in records]
    hashes_by_doc = [
        [hash(text[n : n + length]) for n in range(len(text) - length + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, hashes_by_doc):
        duplicate_mask = bytearray(len(text))
        for n, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                duplicate_mask[n : n + length] = b"\1" * length
        yield text, duplicate_mask


def repeated_passages(records):
    for (doc_id, _), (text, duplicate_mask) in zip(
        records, mark_duplicate_bytes(records, 400)
    ):
        remainder = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(duplicate_mask), sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask)
        ), sha256(remainder)


def deduplicate_lines(records):
    """Yield each record's ID, its original lines and the lines retained after deduplication."""

    def normalize_line(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    min_id_by_line = {
        key: min_doc_id(ids) for key, ids in doc_ids_by_line.items() if len(key) >= 10
    }
    for doc_id, text in records:
        lines = (text or "").split("\n")
        yield doc_id, lines, [
            line
            for line in lines
            if min_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]


def shared_lines(records):
    for doc_id, lines, retained_lines in deduplicate_lines(records):
        yield doc_id, len(lines), len(lines) - len(retained_lines), sha256(
            "\n".join(retained_lines)
        )


def benchmark_overlap(records, benchmark):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        if words := BENCHMARK_WORD_PATTERN.findall(lower(text)):
            for ngram in runs(words, min(10, len(words))):
                ngram_index[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in records:
        words = BENCHMARK_WORD_PATTERN.findall(lower(text))
        matched_positions = set()
        item_ids = set()
        for ngram_size in ngram_sizes:
            for n, ngram in enumerate(runs(words, ngram_size)):
                if ngram in ngram_index:
                    matched_positions.update(range(n, n + ngram_size))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(matched_positions), len(item_ids), sha256(
            ",".join(sorted(item_ids))
        ), bool(matched_positions)


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def personal_data(records):
    for doc_id, text in records:
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in _PII_RULES.items()
        ]
        yield doc_id, *map(len, spans_by_type), sha256(",".join(sum(spans_by_type, [])))
