"""Multi-pattern glob matching with the Shift-And automaton (Baeza-Yates and Gonnet, 1992).

In a pattern, ``**`` matches any text, ``*`` any text without a slash, and ``?`` one character
other than a slash. A backslash escapes the next character.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from logweir.llm.batches import flatten_bytes

_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = _BYTES & 0xC0 == 0x80
_IS_NOT_SLASH = _BYTES != ord("/")
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
# Number of 64-bit state words processed per batch, across all texts in the batch.
_STATE_WORDS = 2**17


def escape(text: str) -> str:
    """Escape glob metacharacters so the pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """A Shift-And automaton that packs all patterns into one multi-word bit vector.

    Each pattern has a start bit followed by one bit per byte it must consume. A bit is set while
    the input read so far matches the pattern up to that position. Each input byte shifts a set
    bit to the next position if that position accepts the byte. A position followed by a star also
    has a self-loop that keeps its bit set.
    """

    def __init__(self, patterns: Sequence[str]):
        empty_mask = np.zeros(256, bool)
        entry_masks = [empty_mask]
        loop_masks = [empty_mask]
        start_bits = []
        end_bits = []
        for pattern in patterns:
            start_bits.append(len(entry_masks))
            entry_masks.append(empty_mask)
            loop_masks.append(empty_mask)
            for token in _GLOB_TOKEN_PATTERN.findall(pattern):
                if token in ("*", "**"):
                    loop_masks[-1] = loop_masks[-1] | _IS_NOT_SLASH | (token == "**")
                elif token == "?":
                    entry_masks.append(_IS_NOT_SLASH & ~_IS_CONTINUATION_BYTE)
                    loop_masks.append(_IS_CONTINUATION_BYTE)
                else:
                    literal = token[-1].encode()
                    entry_masks += [_BYTES == byte for byte in literal]
                    loop_masks += [empty_mask] * len(literal)
            end_bits.append(len(entry_masks) - 1)
        bits = np.arange(len(entry_masks))
        self._enters = _pack_bits(np.array(entry_masks).T)
        self._stays = _pack_bits(np.array(loop_masks).T)
        self._initial = _pack_bits(np.isin(bits, start_bits))
        self._final = _pack_bits(np.isin(bits, end_bits))
        self._ends = np.array(end_bits)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS // len(self._initial), 1)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each text. Texts must be sorted by descending length."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts):
            state = states[:count]
            byte = data[starts[:count] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[byte]
            state |= shifted & self._enters[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self._ends, lowest_bit), -1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, least significant bit first."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")
