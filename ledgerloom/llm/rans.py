"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaving (Giesen 2014).

A block distributes its token ids round-robin across multiple coders (lanes), which advance in
lockstep and share one stream of 32-bit words. All values in the block layout are little-endian:

    id count u32 | lane count u32 | CRC-32 of the ids as u32 | 64-bit state per lane | words

Each block stores its lane states, so it can be decoded independently given the frequency table.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from ledgerloom.errors import LedgerError

PRECISION = 20
MAX_LANES = 1024

# Enough ids per lane to amortize the eight bytes needed to store its state.
_IDS_PER_LANE = 512

_HEADER = struct.Struct("<III")
_WORD_BITS = np.uint64(32)
_LOWEST_STATE = np.uint64(2**31)


class CorruptBlockError(LedgerError):
    """Raised when stored token ids cannot be decoded to their original values."""


class FrequencyTable:
    """Token frequencies quantized to 2 ** `PRECISION` slots, with at least 1 per observed id."""

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.astype(np.uint64)
        self.first_slot = np.cumsum(self.slots) - self.slots

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        """Build a frequency table from a non-empty array of token ids."""
        counts = np.bincount(ids)
        free_slots = 2**PRECISION - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {2**PRECISION} distinct ids")
        slots = (counts > 0) + counts * free_slots // len(ids)
        slots[counts.argmax()] += 2**PRECISION - slots.sum()
        return cls(slots)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by `to_bytes`."""
        try:
            return cls(np.frombuffer(zlib.decompress(data), "<u4"))
        except zlib.error as error:
            raise CorruptBlockError("A frequency table is damaged") from error

    def to_bytes(self) -> bytes:
        """Serialize the slot counts as compressed u32 values, protected by zlib's checksum."""
        return zlib.compress(self.slots.astype("<u4").tobytes())

    @cached_property
    def id_at_slot(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.slots), dtype=np.int32), self.slots.astype(np.int64)
        )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ids in reverse so that they decode in order. Every id must occur in `table`."""
    n_lanes = min(max(len(ids) // _IDS_PER_LANE, 1), MAX_LANES)
    states = np.full(n_lanes, _LOWEST_STATE)
    slots = table.slots[ids]
    first_slot = table.first_slot[ids]
    renorm_limits = slots << np.uint64(63 - PRECISION)
    complement_slots = np.uint64(2**PRECISION) - slots
    words = []
    for start in reversed(range(0, len(ids), n_lanes)):
        step = slice(start, start + n_lanes)
        state = states[: len(ids) - start]
        renorm_lanes = (state >= renorm_limits[step]).nonzero()[0]
        renorm_states = state[renorm_lanes]
        words.append(renorm_states.astype("<u4").tobytes())
        state[renorm_lanes] = renorm_states >> _WORD_BITS
        state += state // slots[step] * complement_slots[step] + first_slot[step]
    header = _HEADER.pack(len(ids), n_lanes, zlib.crc32(ids.astype("<u4")))
    return b"".join([header, states.astype("<u8").tobytes(), *reversed(words)])


def decode_block(block: bytes, table: FrequencyTable) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` if it is truncated or corrupt."""
    try:
        n_ids, n_lanes, checksum = _HEADER.unpack_from(block)
        states = np.frombuffer(block, "<u8", n_lanes, _HEADER.size).copy()
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + states.nbytes)
        ids, cursor = np.empty(n_ids, "<u4"), 0
        for start in range(0, n_ids, n_lanes):
            state = states[: n_ids - start]
            slot = state & np.uint64(2**PRECISION - 1)
            decoded_ids = table.id_at_slot.take(slot.view(np.int64))
            ids[start : start + n_lanes] = decoded_ids
            state >>= np.uint64(PRECISION)
            state *= table.slots.take(decoded_ids)
            state += slot - table.first_slot.take(decoded_ids)
            refill = (state < _LOWEST_STATE).nonzero()[0]
            state[refill] = (
                state[refill] << _WORD_BITS | words[cursor : cursor + len(refill)]
            )
            cursor += len(refill)
    except (struct.error, ValueError) as error:
        raise CorruptBlockError("A block is cut short or damaged") from error
    if (
        cursor != len(words)
        or (states != _LOWEST_STATE).any()
        or zlib.crc32(ids) != checksum
    ):
        raise CorruptBlockError("A block fails its checksum")
    return ids
