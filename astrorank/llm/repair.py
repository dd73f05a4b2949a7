"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A conversation is sound when its roles read: an optional system turn, then pairs of
a user and an assistant turn; or when it is empty.  Edits keep a turn, give it another
role, delete it, or insert an empty turn.  Blank and repeated turns must go, and a
truncated turn costs extra if it stays.

The cheapest edits are a shortest path over (turn, last role so far).  An edge's
weight is one big integer: its high digits are the cost, and each turn has three octal
digits of its own for the letters of its edits, zeros at the end.  The smallest sum is then the
cheapest repair, and among equally cheap ones that whose letters sort first.

A conversation of any length is cut into segments of ``SEGMENT`` turns.  Each is
solved by itself for every role it may start after, once the costs of all that follows are
known from the segments' cost tables.  A turn's letters end with the one edit that
consumes it, so no choice depends on letters beyond its segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.operators.numbering import numbered

SEGMENT = 1000
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3                   # for a truncated turn that stays
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}

STATES = ["", "s", "u", "a"]    # the last role so far, by its initial
ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
FILLED = {"": "u", "s": "u", "u": "a", "a": "u"}    # the role that an inserted or renamed turn takes
DIGIT = {letter: i + 1 for i, letter in enumerate("DIKR")}
WIDTH = 9                       # bits for one turn: three octal digits
FAR = 1 << 60                   # the cost of what can't be reached


def _code(letters: str) -> int:
    return int("".join(str(DIGIT[c]) for c in letters).ljust(3, "0"), 8)


def _after_inserts(state: str) -> Iterator[tuple[str, str]]:
    """No, one or two inserted turns; a third would only repeat the first's role."""
    for n in range(3):
        yield "I" * n, state
        state = FILLED[state]


def _edges(state: str, role: str, fault: str) -> list[tuple[int, int, int]]:
    """``(cost, code, next state)`` of the best way to each next state over one turn."""
    best = {}
    for letters, at in _after_inserts(state):
        ways = [("D", at)]
        if fault != "gone":
            ways += [("R", FILLED[at])] + [("K", role)] * (role in ALLOWED[at])
        for letter, to in ways:
            cost = sum(COST[c] for c in letters + letter) + TRUNCATED * (fault == "cut" and letter != "D")
            best[to] = min(best.get(to, (FAR, 0)), (cost, _code(letters + letter)))
    return [(cost, code, STATES.index(to)) for to, (cost, code) in best.items()]


# A turn as one character, from "a" on: its role's initial (or another one) and its fault.
KINDS = [(role, fault) for role in "sua?" for fault in ("", "cut", "gone")]
EDGES = {chr(97 + i): [_edges(state, *kind) for state in STATES] for i, kind in enumerate(KINDS)}
FINISH = [min((3 * len(letters), _code(letters)) for letters, end in _after_inserts(s) if end in ("", "a")) for s in STATES]


def shortest(turns: str, ends: list[tuple[int, int]]) -> tuple[list[int], int]:
    """The smallest weight from each state before ``turns`` on, and the bits below the cost.

    ``ends`` gives cost and letter code of all that follows, for each state.
    """
    top = WIDTH * (len(turns) + 1)
    best, shift = [(cost << top) + code for cost, code in ends], WIDTH
    price = [c << top for c in range(4 * 3 + TRUNCATED)]
    for turn in reversed(turns):
        best = [min(price[cost] + (code << shift) + best[to] for cost, code, to in edges) for edges in EDGES[turn]]
        shift += WIDTH
    return best, top


def letters_of(weight: int, top: int) -> str:
    """The edit letters in a weight's low digits."""
    return format(weight & ((1 << top) - 1), "o").translate({ord("0"): None} | {ord(str(d)): c for c, d in DIGIT.items()})


def _cost_table(turns: str | None) -> list[int] | None:
    """The lowest cost over a segment from each state to each state, row by row; None stays None."""
    if turns is None:
        return None
    rows = []
    for end in range(4):
        best, top = shortest(turns, [(0 if s == end else FAR, 0) for s in range(4)])
        rows.append([min(b >> top, FAR) for b in best])
    return [rows[end][start] for start in range(4) for end in range(4)]


def _costs_after(tables: list[list[int]]) -> list[list[int]]:
    """For each segment, the lowest cost of all that follows it, for each state it may end in."""
    after = [[cost for cost, _ in FINISH]]
    for table in reversed(tables[1:]):
        after.append([min(table[4 * s + e] + after[-1][e] for e in range(4)) for s in range(4)])
    return after[::-1]


def _end_state(turns: str, letters: str, state: str) -> str:
    rest = iter(turns)
    for c in letters:
        turn = None if c == "I" else next(rest)
        state = KINDS[ord(turn) - 97][0] if c == "K" else state if c == "D" else FILLED[state]
    return state


def _solved(turns: str, after: list[int] | None, first: bool) -> list[dict]:
    """Cost, letters and last state of a segment, for each state it may start in."""
    best, top = shortest(turns, FINISH if after is None else [(cost, 0) for cost in after])
    found = []
    for state, weight in zip(STATES, best[:1] if first else best):
        letters = letters_of(weight, top)
        found.append({"cost": weight >> top, "letters": letters, "end": STATES.index(_end_state(turns, letters, state))})
    return found


def _chained(segments: list[list]) -> tuple[int, str]:
    """Cost and letters of a conversation from its segments in order."""
    state, letters = 0, []
    for way in segments:
        letters.append(way[state]["letters"])
        state = way[state]["end"]
    return segments[0][0]["cost"], "".join(letters)


def _ordered(value: str) -> Column:
    """The values of a group's segments in order."""
    return F.transform(F.array_sort(F.collect_list(F.struct("segment", value))), lambda s: s[value])


def _sorted_turns(turns: DataFrame) -> DataFrame:
    # A struct of one id: null ids then equal each other as keys.
    role, text = [F.coalesce(c, F.lit(" ")) for c in ("role", "text")]
    return turns.select(F.struct("conv_id").alias("chat"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.sha2(text, 256).alias("mark"), text.alias("text"))


@leaves_only_result
def repair_plan(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns take no
    part.  Turns stand by ``turn``, nulls first; those with equal numbers by role and text digest.
    A null role or text counts as one space, and a null ``conv_id`` is a conversation of its own.

    A turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role and
    text as in an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).  ``gaps``
    are turn numbers missing between the first and the last, ``illegal`` neighbours are
    roles that may not follow each other.  ``audit`` has the initials of the edits: Keep, Rerole, Delete, Insert.
    """
    end = F.rtrim("text", F.lit(SPACE))
    rows = materialize(_sorted_turns(turns).select(
        "chat", "turn", "role", "mark", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("cut"),
        F.monotonically_increasing_id().alias("row")))
    rows = materialize(numbered(rows, "chat", ["turn", "role", "mark", "row"]))
    firsts = rows.groupBy("chat", "role", "mark").agg(F.min("place").alias("place")).select("chat", "place", F.lit(True).alias("new"))
    blank, new, cut = F.col("blank"), F.col("new").isNotNull(), F.col("cut")
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3)
    fault = F.when(blank | ~new, 2).when(cut, 1).otherwise(0)
    segments = (rows.join(firsts, ["chat", "place"], "left").withColumn("segment", (F.col("place") / SEGMENT).cast("long"))
                .groupBy("chat", "segment").agg(
                    F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", F.char(97 + 3 * role + fault).alias("kind")))),
                                             lambda t: t["kind"]), "").alias("turns"),
                    F.count_if(blank).alias("blank"), F.count_if(~blank & ~new).alias("duplicate"),
                    F.count_if(~blank & new & cut).alias("truncated")))
    segments = materialize(segments)

    # Only conversations of several segments need to know what follows a segment.
    costs = F.udf(_cost_table, "array<long>", useArrow=True)
    after = F.udf(_costs_after, "array<array<long>>", useArrow=True)
    long_ones = rows.where(F.col("place") == SEGMENT).select("chat")
    following = (segments.join(long_ones, "chat").withColumn("table", costs("turns")).groupBy("chat").agg(_ordered("table").alias("tables"))
                 .select("chat", F.posexplode(after("tables")).alias("segment", "after"), F.size("tables").alias("segments"))
                 .where(F.col("segment") < F.col("segments") - 1).select("chat", F.col("segment").cast("long").alias("segment"), "after"))
    solve = F.udf(_solved, "array<struct<cost:long,letters:string,end:int>>", useArrow=True)
    chain = F.udf(_chained, "struct<cost:long,audit:string>", useArrow=True)
    solved = segments.join(following, ["chat", "segment"], "left").withColumn("ways", solve("turns", "after", F.col("segment") == 0))
    plans = solved.groupBy("chat").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], _ordered("ways").alias("ways"))

    neighbours = rows.select("chat", F.explode(F.array(F.col("place"), F.col("place") + 1)).alias("at"), "place", F.left("role", F.lit(1)).alias("initial"))
    pairs = neighbours.groupBy("chat", "at").agg(F.count(F.lit(1)).alias("n"), F.min_by("initial", "place").alias("a"), F.max_by("initial", "place").alias("b"))
    illegal = pairs.groupBy("chat").agg(F.count_if((F.col("n") == 2) & ~F.concat("a", "b").isin("su", "ua", "au")).alias("illegal"))
    numbers = rows.groupBy("chat").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return (plans.withColumn("plan", chain("ways")).join(illegal, "chat").join(numbers, "chat")
            .select("chat.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit"))


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``(chat, role, text)`` of each repaired turn; role None opens a conversation."""
    chat, state, edits = None, "", iter("")
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.audit is not None:
                yield from ((chat, NAMES[state := FILLED[state]], "") for _ in edits)
                chat, state, edits = row.chat, "", iter(row.audit)
                yield chat, None, None
                continue
            for edit in edits:
                if edit == "D":
                    break
                state = row.role[:1] if edit == "K" else FILLED[state]
                yield chat, row.role if edit == "K" else NAMES[state], "" if edit == "I" else row.text
                if edit != "I":
                    break
    yield from ((chat, NAMES[state := FILLED[state]], "") for _ in edits)


def _replay(turns: DataFrame, plan: DataFrame, write, schema: str) -> DataFrame:
    """``write`` over each conversation's audit followed by its turns in order, row by row."""
    rows = _sorted_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    opening = plan.select(F.struct("conv_id").alias("chat"), "audit")
    sent = rows.unionByName(opening, allowMissingColumns=True)
    ordered = sent.repartition("chat").sortWithinPartitions("chat", F.col("audit").isNull(), "turn", "role", "mark")
    return ordered.select("chat", "audit", "role", "text").mapInPandas(write, schema)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` after the edits in ``plan``; ``turn`` counts from 0."""
    def write(batches):
        found, turn = [], 0
        for chat, role, text in _replayed(batches):
            turn = 0 if role is None else turn + 1
            if role is not None:
                found.append((chat["conv_id"], turn - 1, role, text))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=["conv_id", "turn", "role", "text"])
                found = []
        yield pd.DataFrame(found, columns=["conv_id", "turn", "role", "text"])
    return _replay(turns, plan, write, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string")


def repaired_digests(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: hex SHA-256 of each repaired conversation's ``role:text`` lines.

    The digest is taken turn by turn, so a conversation need not fit in memory.
    """
    def write(batches):
        found, digest, chat, between = [], None, None, ""
        for chat_now, role, text in _replayed(batches):
            if role is None:
                if digest:
                    found.append((chat["conv_id"], digest.hexdigest()))
                chat, digest, between = chat_now, hashlib.sha256(), ""
            else:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        if digest:
            found.append((chat["conv_id"], digest.hexdigest()))
        yield pd.DataFrame(found, columns=["conv_id", "repaired_sha256"])
    return _replay(turns, plan, write, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
