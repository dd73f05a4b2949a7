"""Conversation repair against a search over all edit sequences."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from astrorank.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = text.strip(repair.SPACE)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def by_search(turns):
    """Cheapest edits, first in ASCII order, by uniform-cost search over (cost, letters)."""
    marks, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, roles, said = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(f"{r}:{t}" for r, t in said)
        # The same place with the same last role again: dearer, or later in order with no letters open.
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (i, roles[-1:], letters) in done or letters.endswith("III"):
            continue
        done.add((i, roles[-1:], letters))
        steps = [("I", 3, 0, r, "") for r in ("user", "assistant")]
        if i < len(turns):
            (role, text), extra = turns[i], 3 * (marks[i] == "truncated")
            steps.append(("D", 4, 1, "", None))
            if marks[i] not in ("blank", "duplicate"):
                steps += [("K", extra, 1, role, text)] + [("R", 3 + extra, 1, r, text) for r in ("user", "assistant")]
        for letter, price, used, role, text in steps:
            kept = said if letter == "D" else (*said, (role, text))
            added = "" if letter == "D" else role[:1] or "?"
            heapq.heappush(queue, (cost + price, letters + letter, i + used, roles + added, kept))


def random_chats(seed, count, longest):
    rng = np.random.default_rng(seed)
    texts = ["Yes.", "No!", "why", "", " \n", "So?\r\n", "Done. ", "ok"]      # made up for the test
    roles = ["user", "assistant", "system", "tool", "", " "]
    chats = []
    for _ in range(count):
        n = int(rng.integers(1, longest + 1))
        chats.append([(roles[i], f"{texts[j]}" if j > 2 else f"{k}{texts[j]}") for k, (i, j) in enumerate(zip(
            rng.choice(6, n, p=[.4, .35, .1, .05, .05, .05]), rng.choice(8, n, p=[.5, .15, .1, .05, .05, .05, .05, .05])))])
    return chats


@pytest.mark.parametrize("segment", [1000, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    chats = random_chats(4, 120, 6) + [[("system", "Only this.")], [("user", "a.")] * 5]
    rows = [(i, 3 * k, r, t) for i, c in enumerate(chats) for k, (r, t) in enumerate(c)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = repair.repair_plan(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, plan).collect()}
    lines = {}
    for r in repair.repaired_turns(turns, plan).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: r for r in plan.collect()}
    assert len(got) == len(chats)
    for i, chat in enumerate(chats):
        cost, audit, text = by_search(chat)
        marks, initials = faults(chat), [r[:1] for r, _ in chat]
        assert (got[i].cost, got[i].audit) == (cost, audit), chat
        assert "\n".join(lines.get(i, [])) == text and digests[i] == hashlib.sha256(text.encode()).hexdigest()
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[i].gaps == 2 * (len(chat) - 1)


def test_odd_turns_and_long_conversations(spark):
    rows = [(None, None, None, None), (None, 0, "user", "Hi."), (1, None, "user", "Hi."), (2, 5, "user", "x" * 2_000_000 + "."),
            (2, 5, "assistant", "Both have number five.")]
    rows += [(3, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(2501)]   # starts with the wrong role
    turns = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA + ", chat string")
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in repair.repair_plan(turns).collect()}
    assert got == {None: (0, 1, 4 + 3, "DKI"), 1: (0, 0, 3, "KI"), 2: (0, 0, 6, "IKKI"), 3: (0, 0, 3, "I" + "K" * 2501)}
    assert repair.repair_plan(turns.limit(0)).count() == 0
