"""Secret spans against the patterns as written, and the randomness tests. All credentials here are made up."""

import hashlib
import random
import re
import string

import pytest

from objtable.llm.secrets import covered, find_secrets, longest, randomness, secret_scan


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_known_forms_stay_and_random_strings_are_added(spark):
    rng = random.Random(3)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(44))
    texts = ["é PassWord = 'hunter22x'", "token:token: abcdef", "api_key=abcdef12 apikey: \"zz\"", "AKIA" + "X7" * 8 + " AKIASHORT", "x" + "0f" * 12, "Secret:\x20\x20abc.def", "ſecret=abcdefgh",
             "key " + key, "a" * 30_000 + " token=" + "9" * 50, None, "", "averyveryverylongwordthatisnotasecret version1version1version1version1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as spans", "text as base").repartition(3)
    rows = {r.doc_id: r for r in find_secrets(spark, docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].base_sha256 == hashlib.sha256(plain(text).encode()).hexdigest()
        assert ",".join(s for s in rows[i].spans.split(",") if not s.startswith("random")) == plain(text)
    assert rows[7].spans == "random:4:48"


def test_randomness_tells_keys_from_words():
    rng = random.Random(5)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(200)]
    assert sum(randomness(k) > 0.01 for k in keys) > 190
    assert randomness("aaaaaaaaaabbbbbbbbbb1111111111") < 1e-3
    assert randomness("onlylettersinthisone") is None


def test_keys_within_paths_and_keys_of_letters_only(spark):
    rng = random.Random(8)
    within = ["build/out-dir/" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(28)) for _ in range(40)]
    letters = ["see " + "".join(rng.choice(string.ascii_letters) for _ in range(40)) for _ in range(40)]
    prose = "the international organization of responsible administration keeps understanding communication between representatives " * 20
    words = "internationalorganizationofresponsibleadministration"
    texts = within + letters + [f"{words} src/{words}/main-part"] + [prose] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s] for r in find_secrets(spark, docs).collect()}
    # Randomness is wrongly rejected for about one key in a hundred.
    assert sum(any(a <= 14 and b >= 42 for a, b in spans[i]) for i in range(40)) >= 37
    assert sum(spans[i] == [(4, 44)] for i in range(40, 80)) >= 37
    assert not any(spans[i] for i in range(80, len(texts)))


def test_stored_documents_and_empty_table(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = secret_scan(spark, small).collect()
    assert len(rows) == len(texts)
    assert all(r.base_sha256 == hashlib.sha256(plain(texts[r.doc_id]).encode()).hexdigest() for r in rows)
    assert find_secrets(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_longest_spans_like_comparing_all(seed):
    rng = random.Random(seed)
    spans = [(a, 3, a + rng.randrange(1, 30)) for a in (rng.randrange(400) for _ in range(60))]
    kept = []
    for span in sorted(spans, key=lambda s: (s[0] - s[2], s)):
        if all(span[2] <= a or b <= span[0] for a, _, b in kept):
            kept.append(span)
    assert sorted(longest(spans)) == sorted(kept)
    taken = covered(sorted(spans))
    assert all(taken.overlaps(i, i + 1) == any(a <= i < b for a, _, b in spans) for i in range(450))


def test_a_long_list_of_checksums(spark):
    """Made-up checksums, far more than could be compared in pairs."""
    text = "\n".join(f"{i * 0x9E3779B97F4A7C15F39CC0605CEDC834 % 2**128:032x}" for i in range(1, 200_001))
    found = find_secrets(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_hex == 200_000
