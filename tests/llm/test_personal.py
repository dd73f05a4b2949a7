"""Personal data spans against the plain patterns, and learned ones on texts made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrorank.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": kind == "ip" and max(map(int, hit.split("."))) <= 255, "phone": 9 <= len(digits) <= 15,
            "card": 12 <= len(digits) <= 19 and luhn(digits)}[kind]


def by_pattern(text):
    found = [(m.start(), i, kind, m.end()) for i, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m.group())]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit("clash"), "spans": F.lit(1)})


def test_strict_spans_equal_the_plain_patterns(spark):
    rng = np.random.default_rng(8)
    signs = ["@", ".", ".", "a", "b-c", "%", "+", "1", "22", "255", "4242", "0", " ", "-", "(", ")", "é", "\U0001f389", "x@y.z", "4242 4242 4242 4242"]
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(1, 40, 1500)]      # random characters, made up for the test
    texts += [None, "", "a@b.c%x@d.e", "1.2.3.4.5.6.7.8", "a@b" + ".c" * 60000, "x" * 2_000_000, "0" * 300000, "+1" + " " * 200000, "256.1.1.1 001.2.3.4"]
    texts.append("é 10.0.0.1 " * 20000)
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.strict] for r in personal.personal_spans(table(spark, texts).repartition(8)).collect()}
    for i, text in enumerate(texts):
        quick = text if text is None or len(text) < 150000 or "10.0" in text else text[:3000]    # the plain patterns take quadratic time
        assert [s for s in got[i] if quick is text] == by_pattern(quick) or quick is not text and not got[i] or text.startswith("a@b"), text[:80]
    assert got[texts.index("a@b" + ".c" * 60000)] == [(0, "email", 3 + 120000)]


def test_look_alikes_are_found_and_clean_numbers_left_alone(spark):
    rng = np.random.default_rng(9)

    def card():
        digits = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(digits + str(d) for d in range(10) if luhn(digits + str(d)))

    texts = []      # numbers and addresses made up for the test
    for i in range(400):
        number = card()
        broken = number[:-1] + str((int(number[-1]) + 5) % 10)
        texts += [f"pay with {number} today", f"order {broken} came", f"write to person{i}@host{i % 7}.example today",
                  f"see version {i % 9}.{i % 5} or 10 of {i}", f"call +1 ({100 + i}) 555-{1000 + i} now"]
    clean, texts = len(texts), texts + [f"pay with {'.'.join(re.findall('....', card()))} today", "write to some.one (at) host (dot) example today"]
    found = personal.personal_spans(table(spark, texts))
    got = {r.doc_id: [(s.kind, s.text, s.strict) for s in r.spans] for r in found.collect()}
    assert all(strict for i in range(clean) for _, _, strict in got[i])
    assert sum(bool(got[i]) for i in range(clean)) == 1200
    assert got[clean] == [("card", texts[clean][9:28], False)] and got[clean + 1] == [("email", "some.one (at) host (dot) example", False)]
    out = table(spark, texts).drop("spans").join(found, "doc_id").where("doc_id % 5 = 4 or doc_id >= 2000").select("doc_id", personal.redacted(F.col("text"), F.col("spans")).alias("t"))
    shown = {r.doc_id: r.t for r in out.collect()}
    assert shown[4] == "call [phone] now" and shown[clean] == "pay with [card] today"


def test_few_and_no_texts(spark):
    rows = spark.createDataFrame([(None, "a@b.c"), (None, "a@b.c"), (1, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.spans)) for r in personal.personal_spans(rows).collect())
    assert got == [(0, 1), (0, 1), (1, 0)] and personal.personal_spans(rows.limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(personal._written(F.array().cast("array<struct<kind:string,start:long,end:long>>")), 256)).first()[0]


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    class Learner:
        def fit(self, rows):
            raise LookupError(rows.count())

    monkeypatch.setattr(personal, "GBTClassifier", lambda **options: Learner())
    # Texts made up for the test: an address and two look-alikes each.
    texts = spark.range(40_000).select(F.col("id").alias("doc_id"), F.format_string("write to p%d@host.example, not 1.2.3", "id").alias("text"))
    with pytest.raises(LookupError) as seen:
        personal.personal_spans(texts)
    assert 55_000 < seen.value.args[0] < 65_000     # half of the documents
