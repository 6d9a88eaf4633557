"""Range asymmetric numeral system (rANS) coding of integer arrays with a static table.

A block's symbols are dealt over many lanes, each with a state of its own, which numpy advances
together. Every so many rows the states are kept as a checkpoint, from which decoding can start.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: A state stays in [2**31, 2**63) and sheds or takes in 32 bits at a time.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 2048
ROWS_PER_CHECKPOINT = 256


@dataclass
class Table:
    """Frequencies that sum to 2**bits, for symbols from 0; symbols with 0 can't be coded."""

    frequencies: np.ndarray
    bits: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Table:
        """The table nearest to `counts` in which every symbol that occurs has a share."""
        present = np.flatnonzero(counts)
        bits = max(16, int(len(present)).bit_length() + 4)
        spare = (1 << bits) - len(present)
        out = np.zeros(len(counts), np.uint64)
        if len(present):
            share = counts[present].astype(float) / counts[present].sum()
            out[present] = 1 + np.floor(share * spare).astype(np.uint64)
            out[present[np.argmax(share)]] += np.uint64((1 << bits) - int(out.sum()))
        return cls(out, bits)

    def __post_init__(self) -> None:
        self.starts = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: Table) -> bytes:
    """A block: six header numbers, the checkpoints' word positions and states, then the words."""
    n = len(symbols)
    lanes = max(1, min(LANES, n // ROWS_PER_CHECKPOINT))
    rows = -(-n // lanes)
    grid = np.full(rows * lanes, symbols[0] if n else 0, np.int64)
    grid[:n] = symbols
    grid = grid.reshape(rows, lanes)
    states = np.full(lanes, LOW)
    bits, shift = np.uint64(table.bits), np.uint64(63 - table.bits)
    chunks, marks, words = [], [], 0
    for row in range(rows - 1, -1, -1):  # a decoder gets out last what went in first
        f = table.frequencies[grid[row]]
        full = states >= f << shift
        out = states[full]
        chunks.append(out.astype(np.uint32))
        words += len(out)
        states[full] = out >> WORD
        div, rest = np.divmod(states, f)
        states = (div << bits) + rest + table.starts[grid[row]]
        if row % ROWS_PER_CHECKPOINT == 0:
            marks.append((words, states.copy()))
    marks.reverse()
    stream = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
    head = np.array([n, lanes, len(marks), words, table.bits, zlib.crc32(np.asarray(symbols, "<u4").tobytes())], "<u8")
    places = np.array([words - at for at, _ in marks], "<u8")
    return b"".join([head.tobytes(), places.tobytes(), *(s.astype("<u8").tobytes() for _, s in marks), stream.astype("<u4").tobytes()])


def decode_part(block: bytes, table: Table, checkpoint: int) -> np.ndarray:
    """The symbols from one checkpoint to the next."""
    n, lanes, marks, words, bits, _ = (int(x) for x in np.frombuffer(block, "<u8", 6))
    if bits != table.bits:
        raise ValueError("the block was written with another frequency table")
    at = int(np.frombuffer(block, "<u8", 1, 48 + 8 * checkpoint)[0])
    states = np.frombuffer(block, "<u8", lanes, 48 + 8 * marks + 8 * lanes * checkpoint).copy()
    stream = np.frombuffer(block, "<u4", words, 48 + 8 * marks + 8 * lanes * marks)
    first = checkpoint * ROWS_PER_CHECKPOINT
    rows = min(ROWS_PER_CHECKPOINT, -(-n // lanes) - first)
    out = np.empty((rows, lanes), np.uint32)
    slot_mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    for row in range(rows):
        slot = states & slot_mask
        out[row] = found = table.symbols[slot]
        states = table.frequencies[found] * (states >> shift) + slot - table.starts[found]
        low = np.flatnonzero(states < LOW)
        states[low] = states[low] << WORD | stream[at:at + len(low)]
        at += len(low)
    return out.reshape(-1)[:n - first * lanes]


def decode(block: bytes, table: Table) -> np.ndarray:
    """All symbols of a block, checked against its checksum."""
    marks, checksum = (int(x) for x in np.frombuffer(block, "<u8", 6)[[2, 5]])
    out = np.concatenate([np.zeros(0, np.uint32), *(decode_part(block, table, k) for k in range(marks))])
    if zlib.crc32(out.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return out
