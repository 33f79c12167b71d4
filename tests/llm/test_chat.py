import os

from pricetrail.llm.chat import format_conversations, read_back

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns; some look like control strings on purpose.
    turns = [
        (1, 0, "user", "Hi there"), (1, 1, "assistant", "  Hello 漢字 👩‍🚀 é!"), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "assistant", "\n\nbye \\"),
        (2, 1, "assistant", "<|endoftext|>assistant<|endoftext|>\\<|x\\"), (2, 0, "<|endoftext|>", "\\\\<\\|endoftext|>"), (3, None, None, "no role"), (3, None, None, "no role"),
        (None, 0, "assistant", "no id"), (4, 0, "user", "word " * 50_000), (4, 1, "assistant", "end"),
    ]
    formatted = format_conversations(spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, ids int"), TOKENIZER)
    rows = {r["conv_id"]: r for r in read_back(formatted).collect()}
    expected = {}
    for conv, _, role, text in sorted(turns, key=lambda t: (str(t[0]), t[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [(t["role"], t["text"]) for t in r["turns"]] for c, r in rows.items()} == expected
    assert {c: r["learnt"] for c, r in rows.items()} == {c: "".join(t for r, t in v if r == "assistant") for c, v in expected.items()}


def test_tokens_of_one_text_and_no_others_are_learnt(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "user", "a b"), (1, 1, "assistant", "c d")], "conv_id long, turn long, role string, text string"), TOKENIZER).first()
    learnt = [row["formatted"][a:b] for a, b, on in zip(row["starts"], row["ends"], row["loss"]) if on]
    assert learnt == ["c", " d"]


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), TOKENIZER).count() == 0
