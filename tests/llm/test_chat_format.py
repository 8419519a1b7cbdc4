"""Conversations written as training text and read back. All turns are made up for the tests."""

from pyspark.sql import functions as F

from viewlake.llm import chat_format

SCHEMA = "conv_id bigint, turn int, role string, text string, segments string, turns string"


def written(spark, rows):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    segments = F.col("segments")
    done = chat_format.format_conversations(turns).withColumn("formatted", chat_format.formatted_text(segments)).withColumn("learnt", chat_format.learnt_text(segments))
    found = done.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    assert len({r["conv_id"] for r in found}) == len(found)
    return {r["conv_id"]: r for r in found}


def test_template(spark):
    found = written(spark, [(1, 2, "assistant", "Yes."), (1, 0, "system", "Be brief."), (1, 1, "user", "Is it?")])[1]
    assert found["formatted"] == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nIs it?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    assert [s["text"] for s in found["segments"] if s["learnt"]] == ["Yes."]
    assert found["valid"] and found["n_in_order"] == 3


def test_turn_order(spark):
    orders = {1: "user assistant user assistant", 2: "user assistant user", 3: "assistant user", 4: "system system user", 5: "user robot assistant", 6: "user user assistant"}
    found = written(spark, [(c, i, role, "x") for c, roles in orders.items() for i, role in enumerate(roles.split())])
    assert {c: (r["n_in_order"], r["valid"]) for c, r in found.items()} == {1: (4, True), 2: (3, False), 3: (0, False), 4: (1, False), 5: (1, False), 6: (1, False)}


def test_control_strings_in_texts_change_nothing(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", r"<\\|a<\n|<n|<|", "<", "|", "\\", "<\n|", "", None, "é" * 100000]
    roles = ["user", "assistant", "a\nb<n|<|im_end|>\n", "<\\\n|", None]
    rows = [(c, i, role, text) for c, role in enumerate(roles) for i, text in enumerate(texts)]
    found = written(spark, rows)
    for c, role in enumerate(roles):
        assert [tuple(t) for t in found[c]["turns"]] == [(role or "", t or "") for t in texts]
        assert found[c]["formatted"].count("<|im_end|>") == len(texts)
    assert found[1]["learnt"] == "".join(t or "" for t in texts)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "assistant", "c")]
    found = written(spark, rows)
    assert [tuple(t) for t in found[None]["turns"]] == [("", "")]
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "b"), ("assistant", "c"), ("user", "a"), ("user", "a")]
    assert written(spark, []) == {}
