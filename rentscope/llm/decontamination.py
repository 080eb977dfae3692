"""Find benchmark items inside training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import written
from rentscope.session import read_table

SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.regexp_extract_all(F.lower(text.cast("string")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(rows: DataFrame, *keys: str, length: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(*keys, shingle)`` per run of ``length`` words in the column ``words``."""
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - length))
    each = rows.where(F.size("words") >= length).select(*keys, "words", starts.alias("i"))
    return each.select(*keys, F.xxhash64(*(F.get("words", F.col("i") + k) for k in range(length))).alias("shingle"))


def _all_shingles(rows: DataFrame, short: list[int], *keys: str) -> DataFrame:
    """Shingles of five words, and those of the lengths in ``short`` that whole short items have."""
    return reduce(DataFrame.union, (_shingles(rows, *keys, length=n) for n in [SHINGLE_WORDS, *short]))


def find_benchmark_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose text it holds.

    Returns ``(doc_id, item_id, containment)`` for every pair where the document
    holds at least the share ``containment`` of the item's distinct five-word
    shingles, wherever they stand. An item of fewer words is a single shingle of
    its own length. Case and punctuation do not count. Documents without an id,
    and NULL or empty texts, give no pair; rows that share an id are one
    document, and an item that occurs with several texts is reported with the
    best match.

    Items are partitioned by size. An item of ``n`` shingles is indexed by as
    many of its smallest shingle hashes as a document may lack, plus one: a
    document that holds enough of the item must hold one of them, however long
    the document is. Only hashes up to the largest indexed one are looked up.
    A document found this way is then compared, by all its shingles, with the
    items of the sizes for which it was found.
    """
    texts = items.select("item_id", _words(F.col("text")).alias("words")).distinct().select("item_id", F.xxhash64("words").alias("version"), "words")
    few = texts.select(F.size("words").alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1))
    short = sorted(row.n for row in few.distinct().collect())
    whole = [_shingles(texts.where(F.size("words") == n), "item_id", "version", length=n) for n in short]
    shingles = reduce(DataFrame.union, whole, _shingles(texts, "item_id", "version"))
    sets = shingles.groupBy("item_id", "version").agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
    sets = written(sets.withColumn("size", F.size("shingles")), "item-shingles")
    may_lack = F.col("size") - F.ceil(F.lit(containment) * F.col("size") - 1e-9)
    minima = F.explode(F.slice("shingles", F.lit(1), (may_lack + 1).cast("int")))
    index = written(sets.select("size", minima.alias("shingle")).distinct(), "item-minima")
    ceiling = index.agg(F.max("shingle")).first()[0]

    rows = docs.where("doc_id IS NOT NULL").select("doc_id", _words(F.col("text")).alias("words"))
    looked_up = _all_shingles(rows, short, "doc_id").where(F.col("shingle") <= F.lit(ceiling))
    found = looked_up.join(index, "shingle").groupBy("doc_id").agg(F.collect_set("size").alias("sizes"))
    candidates = written(found, "contaminated-candidates")

    members = written(sets.select("item_id", "version", "size", F.explode("shingles").alias("shingle")), "item-members")
    shared = _all_shingles(rows.join(candidates, "doc_id"), short, "doc_id", "sizes").join(members, "shingle")
    shared = shared.where(F.array_contains("sizes", F.col("size"))).select("doc_id", "item_id", "version", "size", "shingle").distinct()
    share = F.count("*") / F.first("size")
    pairs = shared.groupBy("doc_id", "item_id", "version").agg(share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns and rows without an id stay as they are."""
    found = written(find_benchmark_items(docs, items, containment).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents table, with the share of it that was found."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
