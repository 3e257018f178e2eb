"""Static range asymmetric numeral system (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` is assigned to lane ``i mod n_lanes``. All lanes share one stream of 32-bit words and
advance in lockstep, so each step takes a few vectorized operations.
"""

from typing import Self

import numpy as np

from logweir.llm.batches import lengths_to_offsets

_PRECISION_BITS = 20
_SLOTS = 1 << _PRECISION_BITS
_STATE_LOWER_BOUND = 1 << 32
# Each lane's final state takes 8 bytes, an overhead of 1/16 bit per symbol.
_SYMBOLS_PER_LANE = 1024


class RansCoder:
    """Entropy coder backed by a static table of frequencies that sum to 2^20."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> Self:
        """Build a coder by normalizing counts, giving every observed symbol at least one slot."""
        is_observed = counts > 0
        free_slots = _SLOTS - is_observed.sum()
        if free_slots < 0:
            raise ValueError(f"cannot code more than {_SLOTS} different symbols")
        frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the decoder's initial lane states and the word stream."""
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >> (64 - _PRECISION_BITS) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _PRECISION_BITS)
                + remainder
                + self._first_slots[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the states and words returned by `encode`."""
        states = states.copy()
        symbols = np.empty(n_symbols, np.int32)
        read_pos = 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & (_SLOTS - 1)
            lane_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state >>= _PRECISION_BITS
            state *= self.frequencies[lane_symbols]
            state += slot - self._first_slots[lane_symbols]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                read_pos : read_pos + len(renorm_lanes)
            ]
            read_pos += len(renorm_lanes)
        if read_pos != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the words do not decode with this frequency table")
        return symbols
