"""Texts as byte arrays, cut into pieces of bounded size for array code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20


def pieces(texts: Iterable[bytes], lead: bytes, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(bytes, starts, rows)`` for runs of texts that together stay near ``limit`` bytes.

    Before every stretch of text stand ``len(lead)`` bytes of context: ``lead``
    at the start of a text, the preceding bytes where a long text was cut.
    ``starts`` are the stretches' first own positions and ``rows`` the numbers
    of their texts; a long text yields several stretches.  Empty texts yield none.
    """
    held, starts, rows, size, k = [], [], [], 0, len(lead)
    for row, text in enumerate(texts):
        for at in range(0, len(text), limit):
            stretch = (lead if at == 0 else text[at - k:at]) + text[at:at + limit]
            if held and size + len(stretch) > limit:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(starts), np.array(rows)
                held, starts, rows, size = [], [], [], 0
            held.append(stretch)
            starts.append(size + k)
            rows.append(row)
            size += len(stretch)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(starts), np.array(rows)


def windows(data: np.ndarray, width: int, bits: int) -> np.ndarray:
    """At position ``i``, the ``width`` symbols that end there as one number of ``bits`` bits a symbol."""
    code = data.astype(np.uint32)
    out = code.copy()
    for back in range(1, width):
        out[back:] |= code[:-back] << np.uint32(bits * back)
    return out


def own_positions(size: int, starts: np.ndarray, lead: int) -> np.ndarray:
    """A mask of the positions that are text and not context."""
    own = np.ones(size, bool)
    for back in range(1, lead + 1):
        own[starts - back] = False
    return own


def summed(values: np.ndarray, starts: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` (one row for each position) by text."""
    out = np.zeros((count,) + values.shape[1:])
    np.add.at(out, rows, np.add.reduceat(values, starts, axis=0, dtype=np.float64))
    return out
