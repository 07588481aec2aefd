"""Chat formatting: exact round trips of turns and learned text. All turns here are made up."""

import hashlib
import os
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from objtable.llm.chat import chat_examples, parse, render

TEXTS = st.text(alphabet=st.sampled_from("<|>turnexd é🙂\n"), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_render_can_be_undone(turns):
    assert parse(render(turns)[0]) == turns


def expected(rows):
    out = []
    rows = sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2], r[3]))
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        turns = [(r, x) for _, _, r, x in turns]
        learned = "".join(x for r, x in turns if r == "assistant")
        out.append((str(conv), len(turns), hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    return sorted(out)


def test_odd_turns_survive(spark):
    rows = [(1, 0, "user", "<|end|><|turn|>assistant<|text|>"), (1, 1, "assistant", " leading <|endoftext|> and trailing  "), (1, 2, "assistant", "👩‍👩‍👧 é\n\n"), (2, 0, "assistant", None),
            (2, None, None, "first"), (3, 0, "assistant", "x" * 60_000), (None, 1, "assistant", "lost"), (4, 1, "assistant", "twice"), (4, 1, "assistant", "twice"), (5, 0, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as ids").repartition(4)
    assert sorted((str(r[0]), *r[1:5]) for r in chat_examples(df).collect()) == expected(rows)
    assert chat_examples(df.limit(0)).count() == 0


def test_stored_conversations(spark, small):
    df = spark.read.parquet(f"{small}/conversations.parquet")
    rows = [tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()]
    got = chat_examples(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows)
