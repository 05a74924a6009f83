"""Words of many texts at once, as Arrow arrays without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken apart in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is true for the bytes in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about RUN_BYTES, each with the row it starts at; null becomes empty.

    A text is never divided: a longer one is a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + RUN_BYTES, side="right")), first + 1)
        yield first, pc.fill_null(texts.slice(first, last - first).cast(pa.large_string()), "")
        first = last


def joined_with(*parts: pa.Array | pa.Scalar | str) -> pa.Array:
    """The strings of all but the last of ``parts`` side by side, with the last between them."""
    return pc.binary_join_element_wise(*parts[:-1], pa.scalar(parts[-1], pa.large_string()))


def split_words(texts: pa.Array, gaps: np.ndarray, breaks: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, with A-Z in lower case; the text and the piece of each.

    ``gaps`` and ``breaks`` say which bytes stand between words; those in
    ``breaks`` also end a piece, as does the end of a text. Pieces are numbered
    through all texts, so words next to each other are neighbours in a piece
    exactly if their numbers are equal.
    """
    joined = joined_with(texts, pa.scalar("", pa.large_string()), "\n")
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _FOLD[np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]] if len(joined) else _FOLD[:0]
    offsets = offsets - offsets[0]
    outside = gaps[data] if breaks is None else gaps[data] | breaks[data]
    outside[offsets[1:] - 1] = True
    edges = np.flatnonzero(np.diff(outside, prepend=True))  # start, end, start, end ...
    starts = edges[::2]
    if not len(starts):
        return pa.array([], pa.large_string()), starts, starts
    stretches = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
    words = stretches.take(pa.array(np.arange(0, len(edges), 2)))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    if breaks is None:
        return words, rows, rows
    ends_piece = breaks[data]
    ends_piece[offsets[1:] - 1] = True
    return words, rows, np.cumsum(ends_piece)[starts]
