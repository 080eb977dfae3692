"""Find and remove personal data, and the words that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import written
from rentscope.session import read_table

#: What each kind looks like. Possessive repeats and the conditions on what stands before only keep
#: the search linear: they allow the same matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
WORD = r"[\p{L}\p{N}]++"
KINDS = [*PATTERNS, "term"]
#: Most rows of the table of bits that sorts out words before they are shuffled; each row has 64 bits.
FILTER_ROWS = 1 << 20


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _matches(kind: str, pattern: Column) -> Column:
    """Matches of a pattern in ``text``, and the lengths of the pieces before, between and after them."""
    text = F.col("text")
    return F.struct(
        F.lit(kind).alias("kind"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"),
        F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece)).alias("gaps"),
    )


def _spans(found: DataFrame) -> DataFrame:
    """One row per match of ``found`` (doc_id, match), with its place in code points."""
    each = found.select("doc_id", "match", F.posexplode("match.values").alias("i", "value"))
    each = each.select("doc_id", F.col("match.kind").alias("kind"), "i", "value", F.get("match.gaps", F.col("i")).alias("gap")).distinct()
    width = F.length("value")
    running = F.sum(F.col("gap") + width).over(Window.partitionBy("doc_id", "kind").orderBy("i"))
    return each.withColumn("end", running.cast("bigint")).withColumn("start", F.col("end") - width)


def find_direct(docs: DataFrame) -> DataFrame:
    """Personal data that its form gives away: e-mail and IP addresses, card and phone numbers.

    Returns ``doc_id, kind, start, end, value``, with ends exclusive.
    Matches of a kind do not overlap; one that is no valid address or number is
    dropped. Rows that repeat count once, and a NULL text counts as empty.
    """
    likely = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    kinds = [F.when(likely.get(kind, F.col("text").rlike("[0-9]")), _matches(kind, F.lit(pattern))) for kind, pattern in PATTERNS.items()]
    found = docs.select("doc_id", "text").select("doc_id", F.explode(F.array(*kinds)).alias("match")).where(F.size("match.values") > 0)
    spans = _spans(found)
    return spans.where(_is_valid(F.col("kind"), F.col("value"))).select("doc_id", "kind", "start", "end", "value")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def _terms(text: Column) -> Column:
    """Distinct words, whatever their case."""
    return F.array_distinct(F.transform(_words(text), lambda word: F.lower(word)))


def revealing_terms(docs: DataFrame, direct: DataFrame, disclosure: float = 0.8) -> DataFrame:
    """Words that disclose a protected value to whoever knows the corpus.

    A word's disclosure of a value is their pointwise mutual information over the
    information content of the value: 1 if the word stands in no document but
    those with the value, 0 if the two are independent. Words from ``disclosure``
    on are returned as ``term, kind``. Documents are counted whole, copies too.

    Mutual information overrates rare words: a word that occurs once always seems
    tied to all that its document holds. So it counts only where chance does not
    explain it, that is, where fewer than one word of the whole vocabulary would be
    expected to share so many documents with the value (Chernoff's bound).
    """
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    frequency = written(words.groupBy("term").agg(F.count("*").alias("documents")), "word-frequencies")
    total, vocabulary = F.lit(float(docs.count())), F.lit(float(frequency.count()))

    def beyond_chance(together: Column, documents: Column) -> Column:
        expected = documents * F.col("holders") / total
        return together * F.ln(together / expected) - together + expected > F.ln(vocabulary)

    held = direct.select("doc_id", "kind", "value").distinct()
    values = held.groupBy("kind", "value").agg(F.count("*").alias("holders"))
    # The same condition with the fewest documents that a word can have leaves out only what fails it anyway.
    values = values.where(beyond_chance(F.col("holders"), F.col("holders")))
    held = written(held.join(values, ["kind", "value"]), "shared-values")
    beside = docs.join(held.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).distinct()
    pairs = beside.join(held, "doc_id").groupBy("kind", "value", "holders", "term").agg(F.count("*").alias("together"))
    pairs = written(pairs.where(beyond_chance(F.col("together"), F.col("together"))), "term-pairs")
    shared = F.log2(total * F.col("together") / (F.col("documents") * F.col("holders")))
    ratio = shared / F.greatest(F.log2(total / F.col("holders")), F.lit(1e-9))
    found = pairs.join(frequency, "term").where((ratio >= disclosure) & beyond_chance(F.col("together"), F.col("documents")))
    return found.groupBy("term").agg(F.min("kind").alias("kind"))


def _matching(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``words`` whose lower-cased ``word`` is among the distinct ``terms``.

    Few words of a corpus are, so most are sorted out where they are read. Each
    term sets the bit that its hash names in a table of at most ``FILTER_ROWS``
    rows, small enough to broadcast however many terms there are. A word whose
    bit is not set is no term; the others are then joined with the terms.
    """
    row = F.pmod(F.shiftright("hash", 6), F.lit(FILTER_ROWS)).alias("filter_row")
    bit = F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")
    bits = terms.select(F.xxhash64("term").alias("hash")).groupBy(row).agg(F.bit_or(bit).alias("bits"))
    hashed = words.withColumn("term", F.lower("word")).withColumn("hash", F.xxhash64("term"))
    likely = hashed.withColumn("filter_row", row).join(F.broadcast(bits), "filter_row").where(F.col("bits").bitwiseAND(bit) != 0)
    return likely.join(terms, "term").select(words.columns)


def find_personal_data(docs: DataFrame, disclosure: float = 0.8) -> DataFrame:
    """All spans of :func:`find_direct`, and every occurrence of :func:`revealing_terms` as kind ``term``.

    Tables without rows, and NULL or empty texts, have no spans.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    direct = written(find_direct(docs), "direct-spans")
    terms = written(revealing_terms(docs, direct, disclosure).select("term"), "revealing-terms")
    words = _matching(docs.select("doc_id", F.explode(_words(F.col("text"))).alias("word")), terms)
    spellings = written(words.groupBy("doc_id").agg(F.array_join(F.collect_set("word"), "|").alias("spellings")), "term-spellings")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col("spellings"), F.lit(r")(?![\p{L}\p{N}])"))
    places = _spans(docs.join(spellings, "doc_id").select("doc_id", _matches("term", pattern).alias("match")))
    return direct.union(places.select("doc_id", "kind", "start", "end", "value"))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with direct data generalised to its kind, as in "[EMAIL]", and revealing terms removed.

    Where spans overlap, what the earlier one leaves goes with the later one.
    Other columns, and documents without spans, stay as they are.
    """
    held = "_".join(["spans", *docs.columns])  # a name that no column has
    ordered = F.sort_array(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "kind")))
    found = spans.groupBy("doc_id").agg(ordered.alias(held))
    text = F.col("text")

    def replace(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        between = F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.concat(done["out"], between, mark).alias("out"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))
    clean = F.aggregate(F.col(f"`{held}`"), start, replace, lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text))))
    joined = docs.join(found, "doc_id", "left").withColumn("text", F.when(F.col(f"`{held}`").isNull(), text).otherwise(clean))
    return joined.select(docs.columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind")))
    found = written(find_personal_data(docs), "personal-data").groupBy("doc_id").agg(listed.alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<struct<rank: bigint, start: bigint, end: bigint, kind: string>>"))

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    rows = docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", spans.alias("spans"))
    direct = F.filter("spans", lambda s: s["kind"] != "term")
    return rows.select("doc_id", *map(count, KINDS), F.sha2(joined(direct), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
