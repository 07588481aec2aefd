"""Personal data: patterns compared with a plain scan. All names, numbers and addresses here are made up."""

import re

import pytest
from pyspark.sql import functions as F

from objtable.llm.personal_data import ADDED, BASE, personal_data, personal_data_scan

KINDS = [form.kind for form in BASE + ADDED]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_scan(text: str | None) -> list[tuple[int, str, int]]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(out)]


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("other")).repartition(3)
    found = {r.doc_id: [(s.start, KINDS[s.rank], s.end) for s in r.spans] for r in personal_data(rows).collect()}
    return [found[i] for i in range(len(texts))]


def base_only(spans):
    return [s for s in spans if s[1] in PLAIN]


def test_base_kinds_like_a_plain_scan(spark):
    texts = [None, "", "x", "a@b.c_d@e.f @ a@b a@b@c.d", "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.1 1.2.3", "é🙂 4111 1111-1111 1111 and 4111111111111112 4111  1111",
             "+1 (017) 555-7713 +12 +1 234 567 890 123 456 +1-", "+4111111111111111 4111111111111111@1.1.1.1", "1" * 19 + " " + "0" * 12, "mail@host.example." * 3]
    assert [base_only(s) for s in scan(spark, texts)] == [plain_scan(t) for t in texts]


def test_stored_documents(spark, medium):
    want = sorted((r.doc_id, plain_scan(r.text)) for r in spark.read.parquet(f"{medium}/documents.parquet").collect())
    got = personal_data_scan(spark, medium).collect()
    shown = {r.doc_id: base_only([(int(a), k, int(b)) for k, a, b in (s.split(":") for s in r.spans.split(",") if s)]) for r in got}
    assert sorted(shown.items()) == want
    assert all((r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[1] == k for s in shown[r.doc_id]) for k in PLAIN) for r in got)


def test_long_texts_and_long_lists(spark):
    listed = "4111111111111111 é " * 30_000
    found = scan(spark, ["1" * 2_000_000, "a" * 1_000_000 + "@", "+1" + "(" * 500_000, listed])
    assert found[:3] == [[], [], []]
    assert found[3] == [(19 * i, "card", 19 * i + 16) for i in range(30_000)]


@pytest.mark.parametrize(("text", "kinds"), [
    ("pay to GB82 WEST 1234 5698 7654 32 now", ["iban"]), ("pay to GB82 WEST 1234 5698 7654 33 now", []), ("DE89370400440532013000", ["iban"]),
    ("social security 123-45-6789", ["ssn"]), ("part 123-45-6789", []), ("ssn 000-45-6789", [])])
def test_checksums_and_context(spark, text, kinds):
    assert [kind for _, kind, _ in scan(spark, [text])[0]] == kinds


def test_context_raises_scores_and_repeats_are_kept(spark):
    df = spark.createDataFrame([(1, "phone +1 (017) 555-7713"), (1, "phone +1 (017) 555-7713"), (None, "see +1 (017) 555-7713")], "doc_id long, text string")
    assert sorted(r.spans[0].score for r in personal_data(df).collect()) == [0.5, 0.9, 0.9]
    assert personal_data(df.limit(0)).count() == 0
