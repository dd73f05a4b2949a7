"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1   # odd, so its powers can be inverted modulo 2**64
VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
UPPER = bytes(range(65, 91))
TO_LOWER = bytes.maketrans(UPPER, UPPER.lower())

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, size: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base % (1 << 64), np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * _power("up", BASE, len(data)), out=sums[1:], dtype=np.uint64)
    back = _power("down", pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _stretches(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Texts cut at white space into stretches of about ``PIECE_BYTES`` at most, with the text's number."""
    for row, text in enumerate(texts):
        at = 0
        while len(text) - at > PIECE_BYTES:
            cut = max(text.rfind(s, at + 1, at + PIECE_BYTES) for s in (b" ", b"\n", b"\t"))
            if cut < 0:
                cut = min((p for p in (text.find(s, at + PIECE_BYTES) for s in (b" ", b"\n", b"\t")) if p > 0),
                          default=len(text))
            yield text[at:cut], row
            at = cut
        yield text[at:], row


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and how many each text has.

    Words are the longest runs of bytes other than ASCII white space.
    """
    counts, found = np.zeros(len(texts), np.int64), [np.empty(0, np.uint64)]
    held: list[bytes] = []
    rows: list[int] = []

    def flush() -> None:
        if not held:
            return
        data = np.frombuffer(b" ".join(held) + b" ", np.uint8)
        gap = SPACE[data]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edge = np.append(0, edge)
        starts, ends = edge[::2], edge[1::2]
        found.append(range_hashes(data, starts, ends))
        limits = np.cumsum([len(h) + 1 for h in held])
        per = np.diff(np.append(0, np.searchsorted(starts, limits)))
        np.add.at(counts, rows, per)
        held.clear()
        rows.clear()

    size = 0
    for stretch, row in _stretches(texts):
        if size + len(stretch) > PIECE_BYTES:
            flush()
            size = 0
        held.append(stretch)
        rows.append(row)
        size += len(stretch) + 1
    flush()
    return np.concatenate(found), counts


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted hashes, A-Z taken as lower case.

    A text with fewer words has its whole word sequence as one shingle; a null
    text or one without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(TO_LOWER) for t in texts]
    words, counts = word_hashes(raw)
    factor, joined = np.uint64(0xD6E8FEB86659FD93), words.copy()
    for step in range(1, width):
        joined[:-step] = joined[:-step] * factor + words[step:]
    joined, out, at = mix(joined), [], 0
    for n in counts:
        if n >= width:
            out.append(np.unique(joined[at:at + n - width + 1]))
        elif n:
            short = np.array([n], np.uint64)
            for w in words[at:at + n]:
                short = mix(short * factor + w)
            out.append(short)
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
