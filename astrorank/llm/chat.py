"""Formats chats with any template and finds out, from its output alone, where each turn went.

A template is a function from a list of ``(role, text)`` turns to one string.
It is a black box here.  The chat is rendered turn by turn: what a render adds to
the one before is the new turn's span.  A closing part that every render repeats
at its end belongs to the chat, not to a turn.  If anything else changed, the
template rewrites history, and the first turn at which it did is reported.

The text within a turn's span is found by rendering the turn with two different
single characters instead: they first differ where the text begins.  Assistant
texts found this way form the loss mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

START, END = "<|im_start|>", "<|im_end|>"
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
PROBES = "\ue000", "\ue001"
WINDOW = 32     # turns rendered as one chat
CONTEXT = 2     # earlier turns that a window is rendered after

FORMATTED = ("key long, formatted string, turns array<struct<start:long, end:long, text_start:long, text_end:long, "
             "role:string>>, rewritten_at int")


def escape(text: str) -> str:
    """Text in which no control string can begin; ``unescape`` restores it."""
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The built-in template: every turn between start and end marks, its role on the first line."""
    return "".join(f"{START}{_header(role)}\n{escape(text)}{END}\n" for role, text in turns)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    if b.startswith(a):
        return len(a)
    return len(os.path.commonprefix([a, b]))


Spans = list[tuple[int, int, int, int]]


def _steps(turns: list[tuple[str, str]], template: Template, known: int = 0) -> tuple[str, Spans, int | None]:
    """Render one more turn at a time, after the first ``known`` ones."""
    before, spans, rewritten = template(turns[:known]), [], None
    for n in range(known + 1, len(turns) + 1):
        now = template(turns[:n])
        same = _common(before, now)
        closing = before[same:]
        if closing and not now.endswith(closing):
            rewritten = n - 1 if rewritten is None else rewritten
            closing = ""
        role = turns[n - 1][0]
        a, b = (template([*turns[:n - 1], (role, probe)]) for probe in PROBES)
        begin = _common(a, b)
        spans.append((same, len(now) - len(closing), begin, begin + len(now) - len(a) + 1))
        before = now
    return before, spans, rewritten


def render(turns: list[tuple[str, str]], template: Template) -> tuple[str, Spans, int | None]:
    """The formatted chat, each turn's ``(start, end, text start, text end)``, and where history was rewritten.

    A long chat is rendered window by window, each after a few turns of context,
    so the work grows with its length and not with its square.  That is right if
    the windows' parts make up the render of the whole chat; if they don't, the
    template looks further back, and every prefix is rendered whole.
    """
    if len(turns) <= WINDOW:
        return _steps(turns, template)
    parts, spans, size = [], [], 0
    for at in range(0, len(turns), WINDOW):
        lead = min(at, CONTEXT)
        text, found, rewritten = _steps(turns[at - lead:at + WINDOW], template, lead)
        if rewritten is not None:
            return _steps(turns, template)
        shift = size - found[0][0] if at else 0
        parts.append(text[found[0][0] if at else 0:found[-1][1]])
        spans += [tuple(x + shift for x in s) for s in found]
        size += len(parts[-1])
    whole = template(turns)
    if whole != "".join(parts) + text[found[-1][1]:]:
        return _steps(turns, template)
    return whole, spans, None


def format_chats(rows: DataFrame, template: Template = marked_turns, key: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """``(key, formatted, turns, rewritten_at)``: one row for each conversation.

    Turns stand in order of ``turn``, then role and text; repeated rows stay
    repeated turns.  A null role or text counts as empty and a null ``turn`` comes
    first.  Rows without a key form one conversation with a null key.
    """
    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, turns in zip(batch["key"], batch["said"]):
                said = [(t["role"], t["text"]) for t in turns]
                whole, spans, rewritten = render(said, template)
                out.append((k, whole, [dict(zip(("start", "end", "text_start", "text_end", "role"), (*s, r)))
                                       for s, (r, _) in zip(spans, said)], rewritten))
            yield pd.DataFrame(out, columns=["key", "formatted", "turns", "rewritten_at"]).astype(
                {"key": "Int64", "rewritten_at": "Int64"})

    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (rows.select(F.col(key).cast("long").alias("key"), said.alias("said")).groupBy("key")
            .agg(F.array_sort(F.collect_list("said")).alias("said"))
            .mapInPandas(formatted, FORMATTED).withColumnRenamed("key", key))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a chat that ``marked_turns`` wrote."""
    out = []
    for part in formatted.split(START)[1:]:
        header, _, rest = part.partition("\n")
        out.append((_role(header), unescape(rest[:rest.rindex(END)])))
    return out


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Checksums of what the formatted chats hold, read back from them.

    ``turns_sha256`` covers every turn as role, line feed, text, line feed;
    ``loss_sha256`` and ``loss_chars`` cover the texts under the loss mask, without escapes.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, whole, spans in zip(batch["key"], batch["formatted"], batch["turns"]):
                turns = read_turns(whole)
                loss = "".join(unescape(whole[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == "assistant")
                said = "".join(f"{r}\n{t}\n" for r, t in turns)
                rows.append((k, len(turns), _sha(said), len(loss), _sha(loss), len(whole)))
            yield pd.DataFrame(rows, columns=
                ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"key": "Int64"})

    return chats.select(F.col(key).alias("key"), "formatted", "turns").mapInPandas(
        digest, "key long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumnRenamed("key", key)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
