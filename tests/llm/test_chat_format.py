"""Formatted conversations and what is read back from them; all messages are made up for these tests."""

from pyspark.sql import functions as F

from rentscope.llm import chat_format


def test_control_strings_survive_a_round_trip(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", r"<|end|> <\|end|> <\\|turn|>"), (2, 0, None, None), (1, 2, "user", "a<"), (1, 3, "assistant", "|b")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("parts", chat_format.text_parts(F.col("text")))
    formatted = chat_format.format_conversations(table)
    text = chat_format.formatted_text(F.col("segments"))
    got = {r.conv_id: r for r in formatted.select("conv_id", text.alias("text"), chat_format.read_turns(text).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3]) for r in sorted(rows[:2] + rows[3:], key=lambda r: r[1])]
    assert got[1].learned == "</s>[INST] ok [/INST]|b" and "</s>" not in got[1].text
    assert [tuple(t) for t in got[2].turns] == [("", "")]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "cat.png", 2.0), ("audio", None, "purr.wav", 1.5), ("text", "!", None, None), ("document", None, "a.pdf", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id bigint, turn bigint, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(table).first()
    assert row.segments[1].text == "see <|image|><|audio|>!<|document|>"
    assert [(a.reference, a.tokens) for a in row.attachments] == [("cat.png", 512), ("purr.wav", 38), ("a.pdf", 1)]
    assert row.attachment_tokens == 551 and [s.learned for s in row.segments] == [False, False, False, False, True, False]


def test_control_strings_cut_into_two_texts(spark):
    cuts = [(text[:at], text[at:]) for text in ("<|turn|>", "<|text|>", "<|end|>", "[/INST]", r"</s>", r"<\|end|>") for at in range(1, len(text))]
    rows = [(i, 0, "user", [("text", part, None, None) for part in cut]) for i, cut in enumerate(cuts)]
    rows.append((len(cuts), 0, "user", [("text", "<", None, None), ("image", None, "x", 1.0), ("text", "|end|>", None, None)]))
    table = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts {chat_format.PARTS}")
    turns = chat_format.read_turns(chat_format.formatted_text(F.col("segments")))
    got = {r.conv_id: [turn.text for turn in r.turns] for r in chat_format.format_conversations(table).select("conv_id", turns.alias("turns")).collect()}
    assert got == {**{i: ["".join(cut)] for i, cut in enumerate(cuts)}, len(cuts): ["<<|image|>|end|>"]}
