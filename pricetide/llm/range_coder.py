"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of a few hundred ids. Each lane has its own range coder, and all lanes
advance in lockstep, so each vectorized numpy call codes thousands of ids. The lanes share one model,
which is reset for every block and updated from the ids coded so far. The decoder applies the same
updates, so no statistics are stored.

Block layout (little-endian): the magic bytes, the CRC-32 of the rest of the block, the CRC-32 of the
ids, the id count, the byte length of the tables; the zlib-compressed tables (digit count per lane, then
the delta-encoded distinct ids); and the 24-bit digits, concatenated lane by lane.
"""

from __future__ import annotations

import struct
import zlib
from itertools import pairwise

import numpy as np
import pandas as pd

from pricetide.llm.arrays import lengths_to_offsets

MAX_TOKEN_ID = (1 << 18) - 1

_MAGIC = b"PTR1"
_FRAME, _HEADER = "<4sI", "<IQI"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEADER_BYTES = struct.calcsize(_HEADER)
_LANE_LENGTH = 512
# Steps after which the model is updated. Updates are more frequent early on, when the model changes most.
_MODEL_UPDATE_STEPS = (1, 4, 16, 48, 128, 288)

_DIGIT_BITS = 24
_DIGIT_BASE = 1 << _DIGIT_BITS
_ALL_LANES = slice(None)


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids in the range 0 to `MAX_TOKEN_ID`."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_TOKEN_ID:
        raise ValueError(f"A block holds one or more ids from 0 to {MAX_TOKEN_ID}")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    num_lanes, num_steps = _layout(len(ids))
    grid = np.zeros(num_lanes * num_steps, np.int32)
    grid[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    grid = np.ascontiguousarray(
        np.vstack([np.zeros(num_lanes, np.int32), grid.reshape(num_lanes, num_steps).T])
    )

    model = _ContextModel(len(alphabet))
    encoder = _RangeEncoder(num_lanes, num_steps)
    for first, last in _get_update_intervals(num_steps):
        symbols = grid[first : last + 1]
        entries, state = model.find(symbols), symbols[0]
        for symbol, entry in zip(symbols[1:], entries, strict=True):
            total, _, prediction_start, boost = model.states.take(state, axis=0).T
            encoder.put(
                _ALL_LANES, *model.interval(entry, prediction_start, boost), total
            )
            state = entry.copy()
            escape_lanes = np.flatnonzero(entry < model.size)
            state[escape_lanes] = literals = symbol[escape_lanes]
            encoder.put(
                escape_lanes,
                model.plain_starts[literals],
                model.plain_widths[literals],
                model.plain_starts[-1],
            )
        if last < num_steps:
            model.learn(symbols, entries)

    digits, lengths = encoder.finish()
    tables = zlib.compress(
        np.concatenate([lengths, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    payload = digits.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    body = (
        struct.pack(_HEADER, ids_crc32(ids), len(ids), len(tables)) + tables + payload
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises `CorruptBlockError` if the bytes or decoded ids fail their checksum."""
    body = memoryview(block)[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    checksum, num_ids, table_bytes = struct.unpack_from(_HEADER, body)
    num_lanes, num_steps = _layout(num_ids)
    tables = np.frombuffer(zlib.decompress(body[_HEADER_BYTES:][:table_bytes]), "<u4")
    low, middle, high = (
        np.frombuffer(body[_HEADER_BYTES + table_bytes :], np.uint8)
        .astype(np.int32)
        .reshape(-1, 3)
        .T
    )
    alphabet = np.cumsum(tables[num_lanes:], dtype=np.int32)

    model = _ContextModel(len(alphabet))
    decoder = _RangeDecoder(low | middle << 8 | high << 16, tables[:num_lanes])
    grid = np.zeros((num_steps + 1, num_lanes), np.int32)
    for first, last in _get_update_intervals(num_steps):
        symbols = grid[first : last + 1]
        entries = np.empty((last - first, num_lanes), np.intp)
        state = symbols[0]
        slot_to_entry, slot_to_symbol = model.slot_tables()
        for symbol, entry in zip(symbols[1:], entries, strict=True):
            total, first_slot, prediction_start, boost = model.states.take(
                state, axis=0
            ).T
            target = decoder.peek(_ALL_LANES, total)
            entry[:] = slot_to_entry.take(
                first_slot
                + np.maximum(np.minimum(target, prediction_start), target - boost)
            )
            decoder.take(_ALL_LANES, *model.interval(entry, prediction_start, boost))
            state = entry.copy()
            escape_lanes = np.flatnonzero(entry < model.size)
            state[escape_lanes] = literals = slot_to_symbol[
                decoder.peek(escape_lanes, model.plain_starts[-1])
            ]
            decoder.take(
                escape_lanes, model.plain_starts[literals], model.plain_widths[literals]
            )
            model.symbol.take(state, out=symbol)
        if last < num_steps:
            model.learn(symbols, entries)

    ids = alphabet.take(grid[1:]).T.ravel()[:num_ids]
    if ids_crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids


def _layout(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _LANE_LENGTH)
    return num_lanes, -(-num_ids // num_lanes)


def _get_update_intervals(num_steps: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            [0, *(step for step in _MODEL_UPDATE_STEPS if step < num_steps), num_steps]
        )
    )


def _build_lookup_table(*columns: np.ndarray) -> np.ndarray:
    """Stack columns into an int32 table. Each id needs a random row access, so the table should fit in the CPU cache."""
    return np.stack(columns, axis=1, dtype=np.int32)


class _ContextModel:
    """Predicts a symbol `x` after `b, a` by mixing order-2, order-1 and order-0 models:

        P(x) = w2 * [x is the predicted successor of b, a] + (1 - w2) * (w1 * P1(x | a) + (1 - w1) * P0(x))

    `w1` increases with the count of context `a` and decreases with its number of distinct successors
    (Witten-Bell). `w2` increases as the prediction for `b, a` is correct more often than the lower
    orders expect.

    Each bigram seen so far is an entry with an interval among the successors of its first symbol. The
    first `size` entries are escapes: they hold each symbol's remaining probability mass for unseen
    successors, which are coded with the order-0 model. A lane's state is the entry for its last two
    symbols, or just the last symbol if that bigram is unseen. Floating-point math is limited to the
    four basic arithmetic operations, so the tables are identical on every machine.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.context = np.arange(size)
        self.symbol = np.arange(size, dtype=np.int32)
        self.count, self.guess, self.tries, self.hits = np.zeros((4, size), np.int64)
        self._mix()

    def find(self, symbols: np.ndarray) -> np.ndarray:
        """Look up the entry for each symbol after the first row, using the previous row as context."""
        contexts = symbols[:-1].astype(np.intp)
        bigram_keys = (self.context * self.size + self.symbol)[self.size :]
        indices = (
            pd.Index(bigram_keys)
            .get_indexer((contexts * self.size + symbols[1:]).ravel())
            .reshape(contexts.shape)
        )
        return np.where(indices < 0, contexts, indices + self.size)

    def interval(
        self, entry: np.ndarray, prediction_start: np.ndarray, boost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's start and width after `boost` widens the order-2 prediction and shifts later intervals."""
        start, width = self._intervals.take(entry, axis=0).T.copy()
        return start + boost * (start > prediction_start), width + boost * (
            start == prediction_start
        )

    def slot_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the decoder's lookup tables: slot to entry for all contexts, and slot to symbol for order 0."""
        slot_to_entry = np.repeat(
            self._order.astype(np.int32), self._intervals[self._order, 1]
        )
        return slot_to_entry, np.repeat(self.symbol[: self.size], self.plain_widths)

    def learn(self, symbols: np.ndarray, entries: np.ndarray) -> None:
        """Update the counts from the coded `entries` and rebuild the tables. Modifies `entries` in place."""
        flat_entries = entries.ravel()
        unseen = np.flatnonzero(flat_entries < self.size)
        codes, new_bigrams = pd.factorize(
            flat_entries[unseen] * self.size + symbols[1:].ravel()[unseen]
        )
        flat_entries[unseen] = len(self.count) + codes
        self.context = np.append(self.context, new_bigrams // self.size)
        self.symbol = np.append(self.symbol, (new_bigrams % self.size).astype(np.int32))
        counters = np.pad(
            [self.count, self.guess, self.tries, self.hits],
            [(0, 0), (0, len(new_bigrams))],
        )
        self.count, self.guess, self.tries, self.hits = counters

        prev_entries = entries[:-1].ravel()
        next_entries = entries[1:].ravel()
        new_tries = np.bincount(prev_entries, minlength=len(self.count))
        self.count += new_tries + np.bincount(entries[-1], minlength=len(self.count))
        self.tries += new_tries
        self.hits += np.bincount(
            prev_entries[self.guess.take(prev_entries) == next_entries],
            minlength=len(self.count),
        )
        # Replace predictions that have a low hit rate with the most recent successor.
        latest_successor = np.zeros_like(self.guess)
        latest_successor[prev_entries] = next_entries
        low_hit_rate = (new_tries > 0) & (4 * self.hits < self.tries)
        self.guess[low_hit_rate], self.tries[low_hit_rate], self.hits[low_hit_rate] = (
            latest_successor[low_hit_rate],
            0,
            0,
        )
        self._mix()

    def _mix(self) -> None:
        size = self.size
        context = self.context
        bigrams = slice(self.size, None)
        # Order 0 uses continuation counts (distinct predecessors per symbol), since it is the fallback for unseen bigrams.
        continuation_counts = np.bincount(self.symbol[bigrams], minlength=size)
        self.plain_widths = 1 + continuation_counts * (1 << 16) // max(
            len(context) - size, 1 << 15
        )
        self.plain_starts = lengths_to_offsets(self.plain_widths)
        order0_widths = self.plain_widths[self.symbol]
        order0_widths[:size] = self.plain_starts[-1] - np.bincount(
            context[bigrams], order0_widths[bigrams], size
        )

        num_successors = np.maximum(np.bincount(context[bigrams], minlength=size), 1)
        slots_per_count = (12 * num_successors + 64) / (
            np.bincount(context, self.count) + num_successors
        )
        smoothed_counts = self.count + num_successors[context] * (
            order0_widths / self.plain_starts[-1]
        )
        widths = np.maximum(smoothed_counts * slots_per_count[context] + 0.5, 1).astype(
            np.int64
        )

        self._order = np.argsort(
            context.astype(np.min_scalar_type(size)), kind="stable"
        )
        slots = np.empty_like(widths)
        slots[self._order] = lengths_to_offsets(widths[self._order])[:-1]
        starts = slots - slots[context]
        totals = np.diff(slots[:size], append=widths.sum())[self.symbol]
        self._intervals = _build_lookup_table(starts, widths)

        excess_hits = self.hits - self.tries * (widths[self.guess] / totals) + 0.05
        odds = (
            np.maximum(excess_hits, 0) / (self.tries - self.hits + 2) * (self.guess > 0)
        )
        boosts = np.minimum(odds * totals, _DIGIT_BASE // 4).astype(np.int64)
        self.states = _build_lookup_table(
            totals + boosts, slots[self.symbol], starts[self.guess], boosts
        )


def _find_lanes_to_renormalize(
    lanes: np.ndarray | slice, ranges: np.ndarray
) -> np.ndarray:
    """Return the subset of `lanes` whose range has dropped below `_DIGIT_BASE`."""
    (indices,) = (ranges < _DIGIT_BASE).nonzero()
    return indices if isinstance(lanes, slice) else lanes[indices]


class _RangeEncoder:
    """One range encoder per lane, each with a two-digit window. Carry propagation is deferred until `finish`."""

    def __init__(self, num_lanes: int, num_steps: int) -> None:
        self.low = np.zeros(num_lanes, np.int64)
        self.range = np.full(num_lanes, _DIGIT_BASE * _DIGIT_BASE)
        self.digits = np.zeros((2 * num_steps + 2) * num_lanes, np.int32)
        self.cursor = np.arange(num_lanes)

    def put(
        self,
        lanes: np.ndarray | slice,
        start: np.ndarray,
        width: np.ndarray,
        total: np.ndarray,
    ) -> None:
        unit = self.range[lanes] // total
        self.low[lanes] += unit * start
        self.range[lanes] = new_range = unit * width
        self._shift(_find_lanes_to_renormalize(lanes, new_range))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the digits, concatenated lane by lane, and the digit count per lane."""
        num_lanes = len(self.low)
        self.range[:] = 0
        for _ in range(2):
            self._shift(np.arange(num_lanes))
        lengths = self.cursor // num_lanes
        digits_by_lane = self.digits.reshape(-1, num_lanes)[: lengths.max()].T
        digits = digits_by_lane[np.arange(lengths.max()) < lengths[:, None]]
        while len(carry_indices := np.flatnonzero(digits >= _DIGIT_BASE)):
            digits[carry_indices] -= _DIGIT_BASE
            digits[carry_indices - 1] += 1
        return digits, lengths

    def _shift(self, lanes: np.ndarray) -> None:
        low, cursor = self.low[lanes], self.cursor[lanes]
        self.digits[cursor] = low >> _DIGIT_BITS
        self.cursor[lanes] = cursor + len(self.low)
        self.low[lanes] = (low & _DIGIT_BASE - 1) << _DIGIT_BITS
        self.range[lanes] <<= _DIGIT_BITS


class _RangeDecoder:
    """Decodes the output of `_RangeEncoder`. `code` is the coded value's offset from the low end of the range."""

    def __init__(self, digits: np.ndarray, lengths: np.ndarray) -> None:
        starts = lengths_to_offsets(lengths)[:-1]
        self.digits = digits
        self.cursor = starts + 2
        self.unit = None
        self.code = digits[starts].astype(np.int64) << _DIGIT_BITS | digits[starts + 1]
        self.range = np.full(len(starts), _DIGIT_BASE * _DIGIT_BASE)

    def peek(self, lanes: np.ndarray | slice, total: np.ndarray) -> np.ndarray:
        """Return each lane's current slot in `[0, total)` without consuming it."""
        self.unit = self.range[lanes] // total
        return self.code[lanes] // self.unit

    def take(
        self, lanes: np.ndarray | slice, start: np.ndarray, width: np.ndarray
    ) -> None:
        """Narrow each lane's range to the interval containing its slot. Must follow `peek` on the same lanes."""
        self.code[lanes] -= self.unit * start
        self.range[lanes] = new_range = self.unit * width
        renorm_lanes = _find_lanes_to_renormalize(lanes, new_range)
        cursor = self.cursor[renorm_lanes]
        self.code[renorm_lanes] = (
            self.code[renorm_lanes] << _DIGIT_BITS | self.digits[cursor]
        )
        self.cursor[renorm_lanes] = cursor + 1
        self.range[renorm_lanes] <<= _DIGIT_BITS
