"""Match multiple glob patterns in one pass using the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

Each pattern occupies a range of a shared bit vector: a start bit, then one bit per byte it must consume. A bit is set
while the input so far matches the pattern up to that position. Consuming a byte shifts the vector by one and keeps the
bits that accept the byte; a star adds a self-loop, which lets a bit remain set.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cartonledger.llm.words import byte_mask, get_byte_buffers

_ALL_BYTES = byte_mask(range(256))
_NON_SLASH_BYTES = ~byte_mask(b"/")
_CONTINUATION_BYTES = byte_mask(range(0x80, 0xC0))

# Texts are matched in batches whose state vectors total at most this many 64-bit words.
_STATE_WORDS = 2**18


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    r"""A bit-parallel NFA that matches glob patterns against entire texts.

    ``**`` matches any characters, ``*`` any characters except ``/``, and ``?`` a single character except ``/``. A
    backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        enter_masks, loop_masks, final_states = [], [], []

        def add_state(
            enter_mask: np.ndarray, loop_mask: np.ndarray = ~_ALL_BYTES
        ) -> None:
            enter_masks.append(enter_mask)
            loop_masks.append(loop_mask)

        literal_masks = list(np.eye(256, dtype=bool))
        for pattern in patterns:
            # Start states have no incoming transitions, so no bit can shift in from the previous pattern.
            add_state(~_ALL_BYTES)
            for token in re.findall(r"\*\*|\\?.", pattern, re.DOTALL):
                if token in ("*", "**"):
                    loop_masks[-1] = loop_masks[-1] | (
                        _NON_SLASH_BYTES if token == "*" else _ALL_BYTES
                    )
                elif token == "?":
                    add_state(
                        _NON_SLASH_BYTES & ~_CONTINUATION_BYTES, _CONTINUATION_BYTES
                    )
                else:
                    for byte in token[-1].encode():
                        add_state(literal_masks[byte])
            final_states.append(len(enter_masks) - 1)

        self._finals = np.array(final_states, np.int64)
        is_final = np.isin(np.arange(len(enter_masks)), final_states)
        self._enter, self._stay = (
            _pack_bits(np.array(masks, bool).reshape(-1, 256).T)
            for masks in (enter_masks, loop_masks)
        )
        self._start, self._accept = _pack_bits(
            np.stack([np.roll(is_final, 1), is_final])
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or the number of patterns if none matches."""
        batch_size = max(1, _STATE_WORDS // len(self._start))
        matches = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = self._simulate(texts[start : start + batch_size]) & self._accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_index)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[start : start + batch_size] = np.where(
                bits != 0, np.searchsorted(self._finals, lowest_bit), len(self._finals)
            )
        return matches

    def _simulate(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_byte_buffers(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = offsets[longest_first]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = shifted & self._enter[byte] | state & self._stay[byte]
        return states[np.argsort(longest_first)]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, [(0, 0), (0, 64 - bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
