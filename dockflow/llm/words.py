"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Texts are handled as one UTF-8 buffer per block, so the cost per
word is a few vector operations and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Texts are taken together until a block holds this many characters; one
#: longer text forms a block of its own.
BLOCK_CHARS = 1_000_000
#: Runs without a space of more bytes may be cut into groups of so many
#: characters, as in scripts that write no spaces.
LONG_RUN, GROUP_CHARS = 32, 3

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Besides white space, everything in ASCII that is no letter or digit.
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``first`` and ``last`` hold a word's first and last eight bytes (fewer for
    shorter words), ``length`` its bytes, ``whole`` a hash of all bytes of
    words that these don't cover, ``begin[i]:begin[i + 1]`` the words of text
    ``i``.
    """

    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    whole: np.ndarray
    begin: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return mix(self.first + mix(self.last + self.whole) * np.uint64(3) + self.length.astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x * _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX2
    x ^= x >> np.uint64(29)
    return x


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Split a batch of texts into blocks: the first text's position and the
    UTF-8 texts. A null text counts as empty."""
    start, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and chars + len(data) > BLOCK_CHARS:
            yield start, held
            start, held, chars = i, [], 0
        held.append(data)
        chars += len(data)
    if held:
        yield start, held


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers from each start on, ``sizes`` of them, joined."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)


def _cut_long(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut runs of over ``LONG_RUN`` bytes into groups of characters."""
    long = np.flatnonzero(ends - starts > LONG_RUN)
    if not len(long):
        return starts, ends
    sizes = (ends - starts)[long]
    at = _ranges(starts[long], sizes)
    chars = np.cumsum((buf[at] & 0xC0) != 0x80)
    nth = chars - np.repeat(chars[np.cumsum(sizes) - sizes], sizes)
    new = at[(nth % GROUP_CHARS == 0) & ((buf[at] & 0xC0) != 0x80)]
    cut = np.union1d(starts, new)
    run_ends = ends[np.searchsorted(starts, cut, "right") - 1]
    return cut, np.minimum(run_ends, np.append(cut[1:], len(buf)))


def read_words(texts: list[bytes], lower: bool = False, letters: bool = False, cut: bool = False) -> Words:
    """Find the words of a block of texts. ``letters``: words also end at
    ASCII punctuation. ``cut``: long runs are cut into character groups."""
    buf = np.frombuffer(b"\n" * 8 + b"\n".join(texts) + b"\n" * 9, np.uint8)
    if lower:
        buf = _LOWER[buf]
    space = (_NO_LETTER if letters else _SPACE)[buf]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if cut:
        starts, ends = _cut_long(buf, starts, ends)
    length = ends - starts
    eight = np.lib.stride_tricks.as_strided(buf[:8].view("<u8"), (len(buf) - 7,), (1,))
    short = (np.clip(8 - length, 0, 7) * 8).astype(np.uint64)
    first = (eight[starts] << short) >> short
    last = eight[ends - 8] >> short
    whole = np.zeros(len(starts), np.uint64)
    long = np.flatnonzero(length > 16)
    if len(long):  # eight bytes at a time; the last ones are in ``last``
        parts = (length[long] - 1) // 8
        nth = _ranges(np.zeros(len(long), np.int64), parts)
        chunks = mix(eight[np.repeat(starts[long], parts) + 8 * nth] + nth.astype(np.uint64) * _MIX2)
        whole[long] = np.add.reduceat(chunks, np.cumsum(parts) - parts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = 8 + np.concatenate(([0], np.cumsum(sizes + 1)))
    return Words(first, last, length, whole, np.searchsorted(starts, offsets))
