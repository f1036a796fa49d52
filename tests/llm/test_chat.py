"""All chat turns here are made up for the tests."""

import hashlib
import json

from demandlens.llm.chat import canonical_turns, conversation_digests, escaped, format_conversations, unescaped


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"content": "yo", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"prompt": "hi", "response": "yo"}, {"prompt": "hi", "completion": "yo"}, {"instruction": "hi", "output": "yo"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    frame = spark.createDataFrame(rows, "turns long, record string").withColumnRenamed("turns", "id")
    got = canonical_turns(frame).collect()
    assert all([tuple(t) for t in r.turns] == [("user", "hi"), ("assistant", "yo")] for r in got)
    assert len({r.fingerprint for r in got}) == len(records)


def test_odd_records_have_no_turns_or_null_ones(spark):
    rows = [(None,), ("",), ("not json",), ('{"other": 1}',), ('{"role": null, "content": null}',),
            ('{"messages": []}',)]
    got = canonical_turns(spark.createDataFrame(rows, "record string")).collect()
    assert [r.layout for r in got] == [None, None, None, None, "message", None]
    assert [len(r.turns) for r in got] == [0, 0, 0, 0, 1, 0]
    assert got[3].fingerprint is not None


def test_markers_in_texts_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"<\\/s> [\INST]", "<<|", "[", "", "<|turn|>user<|text|>"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped("text").alias("safe"))
    for text, safe in frame.collect():
        assert unescaped(safe) == text
        assert not any(m in safe for m in ("<|", "</s>", "[INST]", "[/INST]"))


def test_digests_are_read_from_the_training_text(spark):
    said = [(1, 1, "assistant", "b <|end|>"), (1, 0, "user", "a"), (1, 2, "assistant", "c\né"), (2, 0, None, None),
            (None, None, "user", "x"), (1, 1, "assistant", "b <|end|>")]
    rows = [(c, t, json.dumps({"role": r, "content": x})) for c, t, r, x in said]
    formatted, other = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learnt = "b <|end|>b <|end|>c\né"
    assert got[1].n_turns == 4 and got[1].loss_chars == len(learnt) and got[1].loss_sha256 == digest(learnt)
    assert got[1].turns_sha256 == digest("user\na\n" + 2 * "assistant\nb <|end|>\n" + "assistant\nc\né\n")
    assert got[2].turns_sha256 == digest("\n\n") and got[None].n_turns == 1
    assert conversation_digests(formatted.limit(0)).count() == 0 and other.count() == 0


def test_every_record_comes_back_somewhere(spark):
    big = 2 ** 60
    long = "word " * 5_000_000
    rows = [(big + 1, 0, json.dumps({"id": 7, "prompt": long})), (big + 2, 0, json.dumps({"prompt": "b", "tags": ["x"]})),
            (None, 0, json.dumps({"prompt": "c"})), (big + 3, 0, '{"question": "d"}'), (big + 4, 0, None),
            (big + 4, 1, "{"), (big + 5, 0, '{"messages": [{"role": "user", "content": "e"}, 3]}'), (big + 6, 0, "[1]"),
            (big + 7, 0, '{"messages": [{"role": "user", "content": "half a character: \\ud83d"}]}')]
    formatted, other = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    got = {r.conv_id: r.loss_chars + r.formatted_chars for r in conversation_digests(formatted).collect()}
    assert set(got) == {big + 1, big + 2, big + 7, None} and got[big + 1] > len(long)
    left = other.collect()
    assert sorted((r.conv_id - big, r.turn) for r in left) == [(3, 0), (4, 0), (4, 1), (5, 0), (6, 0)]
    assert {r.conv_id - big for r in left if r.fingerprint is None} == {4}
