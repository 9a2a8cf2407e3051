"""Static range asymmetric numeral system (rANS) entropy coding with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Symbol ``i`` of a
block is assigned to lane ``i % num_lanes``. All lanes advance in one vectorized operation and share one word stream.
"""

import numpy as np

_SYMBOLS_PER_LANE = 1024

# Between symbols, each lane's state lies in [2**31, 2**63). Renormalization writes or reads 32 bits at a time.
_STATE_LOWER_BOUND = 1 << 31


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to a power of two, giving every observed symbol a frequency of at least 1."""
    is_observed = counts > 0
    total = 1 << max(16, int(is_observed.sum()).bit_length() + 5)
    frequencies = is_observed + (
        counts / max(1, counts.sum()) * (total - is_observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """Encodes and decodes independent blocks using one frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = len(self._symbol_at).bit_length() - 1

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode a block as the final lane states, where decoding starts, followed by the renormalization words."""
        num_lanes = _num_lanes(len(symbols))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequency.take(lane_symbols)
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            overflow_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state.take(overflow_lanes).astype("<u4"))
            state[overflow_lanes] >>= 32
            state += state // frequency * (
                (1 << self._bits) - frequency
            ) + self._first_slot.take(lane_symbols)
        return b"".join([states, *reversed(words)])

    def decode(self, encoded: bytes, num_symbols: int) -> np.ndarray:
        """Decode a block of ``num_symbols`` symbols."""
        num_lanes = _num_lanes(num_symbols)
        states = np.frombuffer(encoded, "<u8", num_lanes).copy()
        words = np.frombuffer(encoded, "<u4", offset=8 * num_lanes)
        symbols = np.empty(num_symbols, "<u4")
        words_read = 0
        for start in range(0, num_symbols, num_lanes):
            state = states[: num_symbols - start]
            slot = state & ((1 << self._bits) - 1)
            symbols[start : start + num_lanes] = lane_symbols = self._symbol_at.take(
                slot.view(np.intp)
            ).astype(np.intp)
            state >>= self._bits
            state *= self._frequency.take(lane_symbols)
            state += slot - self._first_slot.take(lane_symbols)
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (
                state.take(underflow_lanes) << 32
                | words[words_read : words_read + len(underflow_lanes)]
            )
            words_read += len(underflow_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the block was not encoded with this table")
        return symbols


def _num_lanes(num_symbols: int) -> int:
    return num_symbols // _SYMBOLS_PER_LANE + 1
