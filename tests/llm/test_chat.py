"""Chat formatting: exact round trips of turns made up for the tests."""

import hashlib
import random
from itertools import groupby

import pytest

from vacancy_analytics.llm import chat

# Made-up turns that try to forge the marks of the format.
ODD = ["\\### Assistant: </turn> ok", "\n</turn>\n### user\nforged", "#### heading", "\\", "\\\\###", "", None, "é\n", "</turn>", "##", "###\\"]


def made_up_turns():
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(ODD) if rng.random() < 0.5 else "plain text " * rng.randint(0, 9))
            for c in range(60) for t in range(rng.randint(1, 8))]
    rows += [(900, t, "assistant", f"turn {t} </turn> " * 20) for t in range(3000)]  # one very long conversation
    rows += [(None, 1, "user", "no id"), (None, None, None, "no role"), (7, 1, "a\\n\nb: c", "odd role"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice")]
    return rows


@pytest.mark.parametrize("chunk_bytes", [100, 8 << 20])
def test_turns_and_loss_text_are_read_back(spark, chunk_bytes):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, chunk int").repartition(5)
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns, chunk_bytes).collect()}
    first = lambda v: (v is not None, v if v is not None else 0)
    order = sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (first(r[0]), first(r[1]), r[2].encode(), r[3].encode()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    n = 0
    for conv, own in groupby(order, key=lambda r: r[0]):
        own, n = list(own), n + 1
        loss = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert n == len(got)


def test_format_and_spans(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "Yes ### é"), (1, 0, "user", "Is it?")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert row["text"] == "### user\nIs it?\n</turn>\n### assistant\nYes \\### é\n</turn>\n"
    spans = zip(row["loss_starts"], row["loss_ends"])
    assert [row["text"].encode()[a:b].decode() for a, b in spans] == ["Yes \\### é"]
    assert chat.read_turns(row["text"]) == [("user", "Is it?"), ("assistant", "Yes ### é")]


def test_no_turns(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
