"""Static range asymmetric numeral system (rANS) entropy coder (Duda, "Asymmetric numeral systems", 2013).

Symbol i of a block is assigned to lane i modulo the lane count. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014), so each step is vectorized across lanes.
"""

from functools import cached_property

import numpy as np

_STATE, _WORD = np.dtype("<u8"), np.dtype("<u4")
_WORD_BITS = 32
# Between steps, each state stays in the range [_STATE_LOWER_BOUND, 2**63).
_STATE_LOWER_BOUND = 2**31
_STATE_BITS = 63

# Each lane needs enough symbols to amortize the eight bytes that store its final state.
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


def _get_lane_count(n_symbols: int) -> int:
    return min(n_symbols // _SYMBOLS_PER_LANE + 1, _MAX_LANES)


class FrequencyTable:
    """Symbol frequencies, indexed by symbol from 0. The frequencies must sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts so every observed symbol gets at least one slot. At least one count must be nonzero."""
        n_observed = int(np.count_nonzero(counts))
        n_slots = 2 ** max(n_observed.bit_length() + 5, 12)
        frequencies = (counts / counts.sum() * (n_slots - n_observed)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode symbols as the final lane states followed by the word stream in decoding order."""
        n_lanes, words = _get_lane_count(len(symbols)), []
        states = np.full(n_lanes, _STATE_LOWER_BOUND, _STATE)
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(step_symbols)]
            frequency = self.frequencies[step_symbols]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            renorm_lanes = np.flatnonzero(
                state >= frequency << (_STATE_BITS - self._bits)
            )
            words.append(state[renorm_lanes].astype(_WORD).tobytes())
            state[renorm_lanes] >>= _WORD_BITS
            quotient = state // frequency
            state += (
                (quotient << self._bits)
                - quotient * frequency
                + self._starts[step_symbols]
            )
        return b"".join([states.tobytes(), *reversed(words)])

    def decode(self, data: bytes, count: int) -> np.ndarray:
        """Decode ``count`` symbols from ``data`` produced by ``encode``."""
        n_lanes = _get_lane_count(count)
        symbols = np.empty(count, _WORD)
        position = 0
        states = np.frombuffer(data, _STATE, n_lanes).copy()
        words = np.frombuffer(data, _WORD, offset=states.nbytes)
        for start in range(0, count, n_lanes):
            state = states[: count - start]
            slot = state & (2**self._bits - 1)
            step_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + n_lanes] = step_symbols
            state[:] = (
                self.frequencies[step_symbols] * (state >> self._bits)
                + slot
                - self._starts[step_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
                position : position + len(renorm_lanes)
            ]
            position += len(renorm_lanes)
        if position != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the lanes do not return to their first state")
        return symbols
