"""The dump parser against an independent character-by-character tokenizer, on real and odd lines."""

from __future__ import annotations

import calendar
import re
from datetime import datetime, timezone

from astrorank.sources import dump
from astrorank.sources.schemas import DUMP_LINES
from astrorank.sources.tables import read_dump_lines


def tokenize(body: str):
    """Split a tuple body into raw fields, honouring quotes and doubled quotes; None when unbalanced."""
    fields, current, quoted, i = [], [], False, 0
    while i < len(body):
        ch = body[i]
        if quoted:
            if ch == "'" and i + 1 < len(body) and body[i + 1] == "'":
                current.append("''")
                i += 2
                continue
            if ch == "'":
                quoted = False
            current.append(ch)
        elif ch == "'":
            quoted = True
            current.append(ch)
        elif ch == ",":
            fields.append("".join(current).strip())
            current = []
        else:
            current.append(ch)
        i += 1
    if quoted:
        return None
    fields.append("".join(current).strip())
    return fields


def is_quoted(f: str) -> bool:
    return len(f) >= 2 and f[0] == "'" and f[-1] == "'" and "'" not in f[1:-1].replace("''", "")


def parse_tuple(line: str):
    """The expected parse of one line: None to ignore, 'bad' for a malformed tuple, else the six values."""
    if line.endswith("\r"):
        line = line[:-1]
    if not (line.startswith("(") and (line.endswith("),") or line.endswith(");"))):
        return None
    fields = tokenize(line[1:-2])
    if fields is None or len(fields) != 6:
        return "bad"
    ident, agent, name, method, source, when = fields
    if not re.fullmatch(r"-?\d+", ident) or not (agent == "NULL" or re.fullmatch(r"-?\d+", agent)):
        return "bad"
    texts = []
    for f in (name, method, source):
        if f == "NULL":
            texts.append(None)
        elif is_quoted(f):
            texts.append(f[1:-1].replace("''", "'"))
        else:
            return "bad"
    ts = None
    if when != "NULL":
        m = re.fullmatch(r"'(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})'", when)
        if not m:
            return "bad"
        y, mo, d, h, mi, s = map(int, m.groups())
        if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and s < 60):
            return "bad"
        ts = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    return (int(ident), None if agent == "NULL" else int(agent), *texts, ts)


def expected_parse(lines):
    rows, bad, seen = {}, set(), set()
    for file, no, text in sorted(lines, key=lambda r: (r[0], r[1])):
        parsed = parse_tuple(text)
        if parsed is None:
            continue
        if parsed == "bad":
            bad.add((file, no))
        elif (file, parsed[0]) in seen:
            bad.add((file, no))
        else:
            seen.add((file, parsed[0]))
            rows[(file, no)] = parsed
    return rows, bad


def actual_parse(spark, df):
    rows, rejected = dump.parse_dump_lines(df)
    got = {(r.DumpFile, r.LineNo): (r.AssignmentID, r.AgentID, r.CustomerName, r.CommunicationMethod, r.LeadSource,
                                    r.AssignedDateTime.replace(tzinfo=timezone.utc) if r.AssignedDateTime else None)
           for r in rows.collect()}
    return got, {(r.DumpFile, r.LineNo) for r in rejected.collect()}


def test_parser_matches_tokenizer_on_dump_lines(spark, data_dir):
    df = read_dump_lines(spark, f"{data_dir}/sf0.01")
    lines = [(r.DumpFile, r.LineNo, r.Line) for r in df.collect()]
    assert actual_parse(spark, df) == expected_parse(lines)


def test_odd_lines(spark):
    # Made-up dump lines covering quoting, NULLs, bad dates and repeated ids.
    lines = [
        ("f.sql", 1, "INSERT INTO assignment_history VALUES"),
        ("f.sql", 2, "(1, 7, 'O''Brien, Jr.', 'Phone Call', 'Organic', '2081-01-02 03:04:05'),\r"),
        ("f.sql", 3, "(2, NULL, NULL, 'Text', 'Bought', NULL),"),
        ("f.sql", 4, "(3, 7, 'Cut short'),"),
        ("f.sql", 5, "(4, 7, 'No comma' 'Text', 'Bought', '2081-01-02 03:04:05'),"),
        ("f.sql", 6, "(5, 7, 'Bad day', 'Text', 'Bought', '2081-02-30 03:04:05'),"),
        ("f.sql", 7, "(1, 8, 'Repeat', 'Text', 'Bought', '2081-01-02 03:04:05'),"),
        ("f.sql", 8, "(6, 9, '  spaced  ', ' text', 'BOUGHT', '2081-12-31 23:59:59');"),
        ("g.sql", 1, "(1, 8, 'Other file', 'Text', 'Bought', '2081-01-02 03:04:05');\r"),
        ("f.sql", 9, ""),
    ]
    df = spark.createDataFrame(lines, DUMP_LINES)
    got_rows, got_bad = actual_parse(spark, df)
    want_rows, want_bad = expected_parse(lines)
    assert (got_rows, got_bad) == (want_rows, want_bad)
    assert got_rows[("f.sql", 2)][2] == "O'Brien, Jr."
    assert got_bad == {("f.sql", 4), ("f.sql", 5), ("f.sql", 6), ("f.sql", 7)}


def test_merge_keeps_history_rows_and_is_idempotent(spark, data_dir):
    from astrorank.sources.tables import read_assignments

    folder = f"{data_dir}/sf0.01"
    history = read_assignments(spark, folder)
    archived, _ = dump.parse_dump_lines(read_dump_lines(spark, folder))
    once = dump.merge_into_history(history, archived)
    twice = dump.merge_into_history(once, archived)
    assert once.count() == twice.count() == once.select("AssignmentID").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert history.exceptAll(once).count() == 0


def test_long_names_double_returns_and_ids_in_two_files(spark):
    name = "n" * 200_000
    lines = [("b.sql", 1, f"(1, 7, '{name}', 'Text', 'Bought', NULL),"),
             ("a.sql", 5, "(1, 8, 'First file', 'Text', 'Bought', NULL);\r"),
             ("a.sql", 6, "(2, 8, 'Two returns', 'Text', 'Bought', NULL);\r\r")]
    rows, bad = dump.parse_dump_lines(spark.createDataFrame(lines, DUMP_LINES))
    assert {(r.DumpFile, len(r.CustomerName)) for r in rows.collect()} == {("b.sql", 200_000), ("a.sql", 10)}
    assert bad.count() == 0
    merged = dump.merge_into_history(rows.limit(0), rows).collect()
    assert [(r.AssignmentID, r.CustomerName) for r in merged] == [(1, "First file")]
