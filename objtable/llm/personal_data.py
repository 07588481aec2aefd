"""Personal data in text, found with Spark's own functions only.

Patterns propose spans. Checksums confirm them where a form has one: Luhn's for payment
cards, the remainder by 97 for bank accounts. Words that stand close by, such as "phone"
or "iban", raise a span's score. Mail and network addresses, cards and international phone
numbers are always reported; other forms only if their score is high enough.

Quantifiers are possessive wherever nothing could match after giving characters back, so
that texts of millions of digits or letters take neither a deep stack nor quadratic time.
Patterns test their first character before looking back, which few characters then need.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_NEAR = 40  # characters before and after a span in which context words count


def _always(hit: Column) -> Column:
    return F.lit(True)


def _digits(hit: Column, least: int, most: int) -> Column:
    return F.length(F.translate(hit, "+ ().-", "")).between(least, most)


def _is_card(hit: Column) -> Column:
    return _digits(hit, 12, 19) & F.call_function("luhn_check", F.translate(hit, " -", ""))


def _is_account(hit: Column) -> Column:
    """Whether the first four characters, put last, and all letters read as 10 to 35 make a number that leaves 1 by 97."""
    plain = F.translate(hit, " ", "")
    values = F.transform(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda sum_, v: (sum_ * F.when(v < 10, 10).otherwise(100) + v) % 97) == 1


class Form(NamedTuple):
    """One kind of personal data: a sign every hit has, its pattern, what confirms a hit, its score alone, and words that add 0.4."""

    kind: str
    sign: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: Reported whatever their score, in this order where spans start together.
BASE = (
    Form("email", "@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.6, "mail|contact|write to|address"),
    Form("ip", ".", r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", lambda hit: hit.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"), 0.4, r"\bip\b|host|server|client|login"),
    Form("card", "", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, 0.6, "card|visa|credit|debit|payment"),
    Form("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: _digits(hit, 9, 15), 0.5, r"phone|mobile|\btel|\bcall|\bfax"),
)
#: Reported from the least score on.
ADDED = (
    Form("iban", "", r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _is_account, 0.6, "iban|account|bank|konto|compte|cuenta"),
    Form("ssn", "-", r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"), 0.2, r"\bssn\b|social security"),
)
LEAST_SCORE = 0.5


def _starts(steps: Column) -> Column:
    """Where hits begin, from ``steps``: the length of the text before each hit and its own.

    Running sums are taken in blocks of about the root of their number, as appending to one
    long array would copy it at every step.
    """
    n = F.size(steps)
    block = F.ceil(F.sqrt(n)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / block).cast("int")), lambda b: F.slice(steps, b * block + 1, block))
    sums = F.transform(blocks, lambda part: F.aggregate(part, F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")), lambda own, step: F.struct(
        (own["end"] + step["gap"] + step["size"]).alias("end"), F.array_append(own["starts"], own["end"] + step["gap"]).alias("starts"))))
    shifted = F.transform(sums, lambda part, i: F.struct(part["starts"].alias("starts"), F.aggregate(
        F.slice(sums, F.lit(1), i), F.lit(0), lambda end, earlier: end + earlier["end"]).alias("shift")))
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(F.flatten(F.transform(shifted, lambda part: F.transform(part["starts"], lambda start: start + part["shift"]))))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text): doc_id and spans, a row for each row of ``docs``.

    ``spans`` holds start, rank, end and score, in characters with the end exclusive, by start
    and then rank: the place of the span's kind in BASE + ADDED. Spans of one kind never
    overlap. Null and empty texts have no spans; repeated ids and texts are scanned like others.
    """
    forms = list(enumerate(BASE + ADDED))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    found = found.select("*", *[F.when(F.contains("text", F.lit(form.sign)), F.regexp_extract_all("text", F.lit(form.pattern), F.lit(0))).otherwise(none).alias(f"hits{k}") for k, form in forms])
    found = found.select("*", *[F.when(F.size(f"hits{k}") > 0, F.split("text", form.pattern, -1)).otherwise(none).alias(f"gaps{k}") for k, form in forms])

    def steps(k: int, form: Form) -> Column:
        gaps = F.col(f"gaps{k}")

        def step(hit: Column, i: Column) -> Column:
            near = F.lower(F.concat_ws(" ", F.right(gaps[i], F.lit(_NEAR)), F.left(gaps[i + 1], F.lit(_NEAR))))
            score = F.lit(form.score) + F.when(near.rlike(form.context), 0.4).otherwise(0.0)
            return F.struct(F.length(gaps[i]).alias("gap"), F.length(hit).alias("size"), form.confirmed(hit).alias("confirmed"), score.alias("score"))

        return F.transform(f"hits{k}", step)

    found = found.select("doc_id", *[steps(k, form).alias(f"steps{k}") for k, form in forms])
    found = found.select("*", *[_starts(F.col(f"steps{k}")).alias(f"starts{k}") for k, _ in forms])

    def spans(k: int) -> Column:
        least = 0.0 if k < len(BASE) else LEAST_SCORE
        starts = F.col(f"starts{k}")
        placed = F.transform(f"steps{k}", lambda step, i: F.struct(
            starts[i].alias("start"), F.lit(k).alias("rank"), (starts[i] + step["size"]).alias("end"), step["score"].alias("score"), step["confirmed"].alias("confirmed")))
        return F.filter(placed, lambda span: span["confirmed"] & (span["score"] >= least))

    return found.select("doc_id", F.transform(F.array_sort(F.concat(*[spans(k) for k, _ in forms])), lambda s: s.dropFields("confirmed")).alias("spans"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every stored document: counts and a digest of the base kinds, all spans, and their scores.

    Spans are written kind:start:end and joined by commas, as are scores.
    """
    kinds = F.array(*[F.lit(form.kind) for form in BASE + ADDED])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{form.kind}") for k, form in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["rank"] < len(BASE))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), F.array_join(F.transform("spans", lambda s: F.format_number(s["score"], 1)), ",").alias("scores"))
