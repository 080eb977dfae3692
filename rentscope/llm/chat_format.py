"""Format conversations with typed content parts as training text.

A formatted conversation is a list of segments, each with a flag that says
whether a model learns to write it. Turns are marked by control strings; the
same strings inside messages are escaped, so a message can neither end its turn
nor pose as another role, and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts of control strings, those of other common templates included: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(?=\||/?s>|/?INST\])"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<type: string, text: string, reference: string, units: double>>"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string; more backslashes there are kept."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL, "$1$2")


def text_parts(text: Column) -> Column:
    """A message that is only text, as content parts."""
    none = F.lit(None).cast("string")
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("reference"), F.lit(None).cast("double").alias("units"))
    return F.array(part).cast(PARTS)


def _placeholder(part: Column) -> Column:
    known = F.when(F.lit(False), "")
    for kind in TOKENS_PER_UNIT:
        known = known.when(part["type"] == kind, f"<|{kind}|>")
    return known.otherwise(F.raise_error(F.concat(F.lit("unknown content part: "), part["type"])).cast("string"))


def _flat(parts: Column) -> Column:
    """Parts in order as one string, with a placeholder for each attachment.

    Neighbouring texts are joined before they are escaped, as together they may
    form a control string.
    """

    def add(flat: Column, part: Column) -> Column:
        is_text = F.coalesce(part["type"], F.lit("text")) == "text"
        done = F.when(is_text, flat["done"]).otherwise(F.concat(flat["done"], escape(flat["text"]), _placeholder(part)))
        text = F.when(is_text, F.concat(flat["text"], F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.struct(done.alias("done"), text.alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, add, lambda flat: F.concat(flat["done"], escape(flat["text"])))


def _tokens(part: Column) -> Column:
    """Tokens that a placeholder stands for: at least one, also where the size is unknown."""
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, tokens).otherwise(rate)
    return F.greatest(F.lit(1), F.ceil(F.coalesce(part["units"], F.lit(0.0)) * rate)).cast("bigint")


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows ``(conv_id, turn, role, parts)``.

    Returns ``conv_id``, ``n_turns``, ``segments`` (text, learned), ``attachments``
    (turn, type, reference, tokens) in the order of their placeholders, and
    ``attachment_tokens``. Turns come by number, NULL first; equal numbers by
    role and then text, and repeated rows stay repeated. A NULL role, text or
    list of parts is empty. An unknown type of part is an error. An empty table
    gives no rows.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    files = F.filter(parts, lambda part: F.coalesce(part["type"], F.lit("text")) != "text")
    rows = messages.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("bigint").alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            _flat(parts).alias("body"),
            F.transform(files, lambda part: F.struct(part["type"].alias("type"), part["reference"].alias("reference"), _tokens(part).alias("tokens"))).alias("files"),
        ).alias("message"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def segments(m: Column) -> Column:
        def segment(text: Column, learned: Column) -> Column:
            return F.struct(text.alias("text"), learned.alias("learned"))

        head = segment(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)), F.lit(False))
        return F.array(head, segment(m["body"], m["role"] == learned_role), segment(F.lit(END), F.lit(False)))

    def attachments(m: Column) -> Column:
        return F.transform(m["files"], lambda f: F.struct(m["turn"].alias("turn"), f["type"].alias("type"), f["reference"].alias("reference"), f["tokens"].alias("tokens")))

    found = F.flatten(F.transform("messages", attachments))
    return whole.select(
        "conv_id",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.flatten(F.transform("messages", segments)).alias("segments"),
        found.alias("attachments"),
        F.aggregate(found, F.lit(0).cast("bigint"), lambda total, f: total + f["tokens"]).alias("attachment_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What a model learns to write, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted string, unescaped; attachments stay placeholders."""
    turns = F.split(text, r"<\|turn\|>")

    def turn(raw: Column) -> Column:
        body = F.substring_index(F.substring_index(raw, TEXT, -1), END, 1)
        return F.struct(unescape(F.substring_index(raw, TEXT, 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), turn)
