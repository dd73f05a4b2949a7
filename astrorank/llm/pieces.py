"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are laid out as one text and its suffixes sorted
by as many characters as the longest piece has.  A binary search finds the range
of suffixes that begin with each piece, that is, all its occurrences.  These
are the edges of a graph over text positions; sorted by where they end, they are
relaxed once from left to right.

The vocabulary is a byte-pair one, whose encoding is not the path of best total
score but the one that merging pairs by rank arrives at.  That path is the only
one in which every two neighbouring pieces would also come out of merging their
joined text.  So an edge is relaxed if its piece may follow the piece its start
was reached with; each position then has exactly one predecessor.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.sources.tables import table_path

GAP = "\u2581"
KEPT_WORDS = 250_000
TEXTS = 256
BLOCK_CHARACTERS = 1 << 17   # characters of new words matched at once; a longer word is a block of its own


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text into words that no merge reaches beyond, so each can be encoded by itself.

    Two characters that stand side by side in some piece belong to one group, and so do
    those joined through others.  No piece spans two groups.  So a word ends before a gap
    and where the group changes, as between a letter and a comma, and far fewer
    different words are left than between gaps.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        joined = set(piece.lstrip(GAP))
        for other in [group[c] for c in joined if c in group]:
            joined |= other
        group.update(dict.fromkeys(joined, joined))
    groups = sorted({id(g): sorted(g) for g in group.values() if len(g) > 1}.values(), key=len, reverse=True)
    classes = ["".join(map(re.escape, g)) for g in groups]
    runs = [f"[{c}]+" for c in classes] + [f"[^{GAP}{''.join(classes)}]+"]
    return re.compile(f"{GAP}*(?:{'|'.join(runs)})|{GAP}+")


class PieceVocabulary:
    """Pieces with their scores, taken from a SentencePiece model file's content."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        self.text = [sp.id_to_piece(i) for i in range(self.size)]
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(self.size) if sp.is_byte(i)}
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(self.size)]
        self.rank = {t: (-sp.get_score(i), i) for i, t in enumerate(self.text) if not special[i]}
        self.unknown = sp.unk_id()
        if any(GAP in t.lstrip(GAP) for t in self.rank):
            raise ValueError("a piece spans several words; this encoder needs pieces within words")
        self.words = word_pattern(self.rank)
        raw = {i: bytes([b]) for b, i in self.bytes.items()}
        self.plain = [raw.get(i, b"" if special[i] else t.replace(GAP, " ").encode()) for i, t in enumerate(self.text)]

        self._tabulate_splits()

    def _tabulate_splits(self) -> None:
        """For each pair of pieces whose joined text is a piece, its merge order; and each piece's last merge."""
        order = {t: n + 1 if len(t) > 1 else 0 for n, (t, _) in enumerate(sorted(self.rank.items(), key=lambda item: item[1]))}
        pairs, joined = [], []
        # Which two pieces a piece is merged from: the split whose parts can stand side by side until then.
        self.order = np.zeros(self.size + 1, np.int64)
        self.halves = np.full((self.size + 1, 2), -1)
        for text, (_, i) in self.rank.items():
            self.order[i] = order[text]
            for cut in range(1, len(text)):
                a, b = self.rank.get(text[:cut]), self.rank.get(text[cut:])
                if a and b:
                    pairs.append(a[1] * (self.size + 1) + b[1])
                    joined.append(order[text])
        by_pair = np.argsort(pairs, kind="stable")
        self.pairs, self.joined = np.array(pairs, np.int64)[by_pair], np.array(joined, np.int64)[by_pair]
        self.whole = np.zeros(self.size + 1, bool)       # pieces that merging their own text arrives at
        for text, (_, i) in sorted(self.rank.items(), key=lambda item: len(item[0])):
            parts = self.merged(text)
            self.whole[i] = len(parts) == 1
            if len(text) > 1 and self.whole[i]:
                self.halves[i] = [self.rank[p][1] for p in self.last_merge]

    def merged(self, text: str) -> list[str]:
        """The pieces that merging the best-ranked neighbours, leftmost first, leaves of a short text."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.rank[p][0], i) for i, p in enumerate(a + b for a, b in zip(parts, parts[1:])) if p in self.rank]
            if not joined:
                break
            _, i = min(joined)
            self.last_merge = parts[i:i + 2]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces leaves just these two, for many pairs at once.

        Undoes the merges of both pieces from the last one back.  If at some moment the
        two parts that touch would have merged before the next merge of either, they don't stay apart.
        Where equal parts touch, as in a run of one sign, what merges depends on what stands further
        left; these few pairs are merged from their characters.
        """
        good = self.whole[left] & self.whole[right]
        at = np.flatnonzero(good)
        a, b = left[at], right[at]
        until = np.full(len(at), np.iinfo(np.int64).max)     # merges from this one on come too late to join the two
        equal = [np.empty(0, np.int64)]
        while len(at):
            equal.append(at[a == b])
            code = a * (self.size + 1) + b
            place = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            joins = (self.pairs[place] == code) & (self.joined[place] < until)
            good[at[joins]] = False
            # Of equal merges the left one comes first, so the right one is undone first.
            first, second = self.order[a], self.order[b]
            go = ~joins & ((first > 0) | (second > 0))
            at, a, b, first, second = at[go], a[go], b[go], first[go], second[go]
            undo = first > second
            # The touching pair stands to the right of the left piece's merges and to the left of the right one's.
            until = np.where(undo, first, second + 1)
            a, b = np.where(undo, self.halves[a, 1], a), np.where(undo, b, self.halves[b, 0])
        for i in np.unique(np.concatenate(equal)).tolist():
            pair = [self.text[left[i]], self.text[right[i]]]
            good[i] = self.merged("".join(pair)) == pair
        return good


def _blocks(words: list[str]) -> Iterator[list[str]]:
    """The words in runs of bounded length, so that matching them takes bounded memory."""
    held, size = [], 0
    for word in words:
        if held and size + len(word) > BLOCK_CHARACTERS:
            yield held
            held, size = [], 0
        held.append(word)
        size += len(word) + 1
    if held:
        yield held


class SuffixMatcher:
    """Encodes texts with a vocabulary; remembers a bounded number of words and neighbour checks."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        v = self.vocabulary = vocabulary
        self.pieces = np.array(sorted(v.rank))
        self.ids = np.array([v.rank[t][1] for t in self.pieces])
        self.beyond = np.char.add(self.pieces, chr(0x10FFFF))   # sorts after all that begins with the piece
        self.lengths = np.char.str_len(self.pieces)
        self.longest = int(self.lengths.max())
        self.alphabet = np.array(sorted(ord(t) for t in v.rank if len(t) == 1))
        self.free = v.size                       # stands for the start of a word or a character without a piece
        self.pairs = np.empty(0, np.int64)
        self.allowed = np.empty(0, bool)
        self.known: dict[str, bytes] = {}

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(end, start, piece)`` of every occurrence of every piece."""
        width = self.longest
        padded = np.concatenate([codes, np.full(width, ord("\n"), np.uint32)])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, width)[:len(codes)])
        suffixes = suffixes.view(f"U{width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        first = np.searchsorted(ranked, self.pieces)
        found = np.flatnonzero(np.strings.startswith(ranked[np.minimum(first, len(ranked) - 1)], self.pieces))
        first = first[found]
        count = np.searchsorted(ranked, self.beyond[found], side="right") - first
        which = np.repeat(found, count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        start = order[at]
        bare = np.flatnonzero(~np.isin(codes, self.alphabet) & (codes != ord("\n")))
        return (np.concatenate([start + self.lengths[which], bare + 1]), np.concatenate([start, bare]),
                np.concatenate([self.ids[which], np.full(len(bare), self.free)]))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave the two pieces side by side."""
        code, back = np.unique(left * (self.free + 1) + right, return_inverse=True)
        place = np.searchsorted(self.pairs, code)
        new = code[(place == len(self.pairs)) | (self.pairs[np.minimum(place, len(self.pairs) - 1)] != code)] \
            if len(self.pairs) else code
        if len(new):
            v, (a, b) = self.vocabulary, divmod(new, self.free + 1)
            found, both = (b == self.free) | v.whole[b], (a != self.free) & (b != self.free)
            found[both] = v.stay_apart(a[both], b[both])
            order = np.argsort(np.concatenate([self.pairs, new]), kind="stable")
            self.pairs = np.concatenate([self.pairs, new])[order]
            self.allowed = np.concatenate([self.allowed, found])[order]
        return self.allowed[np.searchsorted(self.pairs, code)][back]

    def _segment(self, words: list[str]) -> list[bytes]:
        """The ids of each word as packed integers."""
        size = np.array([len(w) for w in words])
        # Words stand apart by a line feed, which no piece holds; line feeds inside words stay bare characters.
        codes = np.frombuffer("\n".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.append(0, np.cumsum(size + 1)[:-1])
        end, start, piece = self._edges(codes)
        inner = np.flatnonzero(codes == ord("\n"))
        inner = inner[~np.isin(inner, begin[1:] - 1)]
        end, start, piece = (np.concatenate(p) for p in ((end, inner + 1), (start, inner), (piece, np.full(len(inner), self.free))))
        step = end - np.repeat(begin, size + 1)[start]
        # Short words have small steps, which sort much faster as short integers.
        order = np.argsort(step.astype(np.uint16) if size.max() < 1 << 16 else step, kind="stable")
        end, start, piece, step = end[order], start[order], piece[order], step[order]
        reached, came = np.full(len(codes) + 1, -1), np.full(len(codes) + 1, -1)
        reached[begin] = self.free
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            e, s, p = end[a:b], start[a:b], piece[a:b]
            ready = reached[s] >= 0
            e, s, p = e[ready], s[ready], p[ready]
            good = self._may_follow(reached[s], p)
            # The start of the next word keeps its own mark: its position is not an end of this one.
            reached[e[good]], came[e[good]] = p[good], s[good]
        return self._paths(codes, begin, size, reached, came)

    def _paths(self, codes: np.ndarray, begin: np.ndarray, size: np.ndarray, reached: np.ndarray,
               came: np.ndarray) -> list[bytes]:
        v, ends = self.vocabulary, begin + size
        at, stop, visited = ends, begin, [np.empty(0, np.int64)]
        while len(at := at[more := at > stop]):
            visited.append(at)
            at, stop = came[at], stop[more]
        on_path = np.sort(np.concatenate(visited))
        found = reached[on_path]
        packed = found.astype("<u4").tobytes()
        first, last = np.searchsorted(on_path, begin, side="right"), np.searchsorted(on_path, ends, side="right")
        out = [packed[4 * a:4 * b] for a, b in zip(first.tolist(), last.tolist())]
        # Words with characters that have no piece: these characters are written as bytes.
        bare = on_path[found == self.free] - 1
        for w in np.unique(np.searchsorted(begin, bare, side="right") - 1).tolist():
            ids = []
            for end, p in zip(on_path[first[w]:last[w]].tolist(), found[first[w]:last[w]].tolist()):
                ids += [p] if p != self.free else [v.bytes[x] for x in chr(codes[end - 1]).encode("utf-8", "replace")] if v.bytes else [v.unknown]
            out[w] = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as packed unsigned 32-bit integers."""
        split = [self.vocabulary.words.findall(GAP + t.replace(" ", GAP)) if t else [] for t in texts]
        every = set().union(*split)
        new = list(every.difference(self.known))
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = list(every)
        for words in _blocks(new):
            self.known.update(zip(words, self._segment(words)))
        known = self.known
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        plain = self.vocabulary.plain
        return b"".join([plain[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def matcher_of(model: bytes) -> SuffixMatcher:
    """The matcher of this Python process: tasks that run in it one after another share what it remembers."""
    return SuffixMatcher(PieceVocabulary(model))


def encoded(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_pieces, ids, restored)`` of every whole text.

    ``ids`` holds the piece ids as unsigned 32-bit little-endian integers;
    ``restored`` says that decoding them gives back the text exactly.  A null or
    empty text has no ids.  Repeated rows are encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = matcher_of(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                rows = batch.iloc[at:at + TEXTS]
                texts = [t or "" for t in rows["text"]]
                ids = matcher.encode(texts)
                yield pd.DataFrame({"key": rows["key"], "n_pieces": [len(i) // 4 for i in ids], "ids": ids,
                                    "restored": [matcher.decode(i) == t for i, t in zip(ids, texts)]})
        matcher.known.clear()   # other tasks of this process need the memory

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        encode, f"key {kind}, n_pieces long, ids binary, restored boolean").withColumnRenamed("key", key)


def model_bytes(path: str | None = None) -> bytes:
    """The content of a model file; by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document, with a check that they decode to the same text."""
    return encoded(spark.read.parquet(table_path(base, "documents")), model_bytes())
