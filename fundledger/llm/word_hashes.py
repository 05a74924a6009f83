"""64-bit hashes of words and word windows, computed for many texts at once.

Texts are joined into one byte array. A word's hash is the sum of its scrambled
blocks of eight bytes, each scrambled with its place in the word, so no pattern
of letters makes different words equal. A prefix sum over the word hashes then
gives the hash of every run of ``k`` words, at the same cost for any ``k``. Words
are separated by the ASCII white space characters space, tab, line feed,
vertical tab, form feed and carriage return. Equal word runs always have equal
hashes; different runs of up to a hundred words collide with a chance of about
2**-64 per pair, and of 2**-40 for the most regular patterns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 1 << 20
BLOCK = 8
#: Keeps the first 1 to 8 bytes of a block, by their number.
_FIRST_BYTES = np.array([2 ** (8 * count) - 1 for count in range(BLOCK + 1)], dtype=np.uint64)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(max(size, CHUNK_BYTES + 2), base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.multiply.accumulate(factors)
    return _POWERS["up"][:size], _POWERS["down"][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs end far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about one megabyte, each with its first row; None is empty."""
    first, run, size = 0, [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, run, size = row, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts. ``fold_case``
    makes words that differ only in the case of A-Z equal.
    """
    joined = b"\n" + b"\n".join(texts) + b"\n" * BLOCK
    data = np.frombuffer(joined.lower() if fold_case else joined, dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return _sums_of_blocks(data, starts, lengths), np.searchsorted(starts, offsets)


def _sums_of_blocks(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each stretch of ``data``; BLOCK - 1 more bytes must follow the last."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    place = np.arange(blocks.sum()) - np.repeat(first, blocks)
    at = np.repeat(starts, blocks) + BLOCK * place
    held = np.minimum(np.repeat(lengths, blocks) - BLOCK * place, BLOCK)
    values = sliding_window_view(data, BLOCK)[at].view("<u8")[:, 0] & _FIRST_BYTES[held]
    scrambled = mix(mix(values) + (place + 1).astype(np.uint64) * np.uint64(_BASE))
    return mix(np.add.reduceat(scrambled, first) + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty for fewer words."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * up[: len(words)])])
    return mix((sums[size:] - sums[:-size]) * down[: len(words) - size + 1])
