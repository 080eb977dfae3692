"""Drop lines that many documents repeat, keeping one copy."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentscope.llm.tables import small_batches, written
from rentscope.session import read_table

BLANKS = " \t\n\x0b\x0c\r"
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Most common lines that every task holds at once, in 24 bytes each.
TABLE_LINES = 1_000_000


def split_lines(text: Column) -> Column:
    """Lines between line feeds; NULL or an empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _long_lines(texts: Iterable[str | None], min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the text, and 128-bit hash of the key of every line whose key is long enough.

    The key is the line without blanks at its ends and with A-Z in lower case.
    """
    rows, places, hashes = [], [], []
    for row, text in enumerate(texts):
        for place, line in enumerate((text or "").split("\n")):
            key = line.strip(BLANKS)
            if len(key) >= min_chars:
                rows.append(row)
                places.append(place)
                hashes.append(blake2b(key.encode().translate(LOWER), digest_size=16).digest())
    return np.array(rows, np.int64), np.array(places, np.int32), np.frombuffer(b"".join(hashes), "S16")


def _hash_lines(min_chars: int):
    """Function for ``mapInArrow`` over ids and texts: one row per long line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            rows, places, hashes = _long_lines(texts, min_chars)
            high, low = hashes.view(np.int64).reshape(-1, 2).T
            n_lines = np.array([(text or "").count("\n") + 1 for text in texts], np.int32)
            columns = high, low, np.asarray(batch.column(0))[rows], places, n_lines[rows]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["high", "low", "doc_id", "line", "n_lines"])

    return run


def _stream_lines(min_docs: int):
    """Function for ``mapInArrow`` over lines sorted by key and descending document.

    A key whose rows lie within one batch is settled at once: its first document,
    ``last_doc``, keeps its lines, the others lose theirs. The first and last key
    of a batch may go on elsewhere, so their rows are passed on as open. Rows of
    settled keys that few documents hold are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, doc = (np.asarray(column) for column in batch.columns[:3])
            if not len(doc):
                continue
            new_key = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            new_doc = new_key | np.append(True, doc[1:] != doc[:-1])
            key = np.cumsum(new_key) - 1
            docs = np.bincount(key, weights=new_doc)
            is_open = (key == 0) | (key == key[-1])
            columns = [*batch.columns, pa.array(doc[new_key][key]), pa.array(is_open)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "last_doc", "open"]).filter(pa.array(is_open | (docs[key] >= min_docs)))

    return run


def _recurring_lines(docs: DataFrame, min_chars: int, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Rows of the lines that recur, and which keys of their open rows are common.

    Only 128-bit hashes of lines move. They are dealt out by ranges of key and
    document, so a line that a third of all documents share is spread over many
    tasks, and each task streams through its sorted rows.
    """
    each = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "high bigint, low bigint, doc_id bigint, line int, n_lines int"
    hashed = written(each.mapInArrow(_hash_lines(min_chars), schema), "line-hashes")  # finding the ranges takes a pass of its own, which then need not split the texts again
    in_order = hashed.repartitionByRange("high", "low", "doc_id").sortWithinPartitions("high", "low", F.desc("doc_id"), "line")
    found = written(in_order.mapInArrow(_stream_lines(min_docs), f"{schema}, last_doc bigint, open boolean"), "repeated-lines")
    spread = found.where("open").select("high", "low", "doc_id").distinct().groupBy("high", "low").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
    return found, written(spread.where(F.col("docs") >= min_docs), "common-lines")  # on its own, so that the rows of a very common line need not meet in one task


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines stay, for every document that loses some.

    Lines are compared without blanks at their ends and with A-Z in lower case.
    Such a key of at least ``min_chars`` characters in at least ``min_docs``
    documents keeps its lines only in the document with the largest id. Returns
    ``doc_id``, ``n_dropped`` and ``keep``: one bit per line, first line first,
    packed and compressed with zlib. Other documents keep all lines. Rows
    without an id take no part; rows that share an id count as one document; an
    empty table gives no rows.
    """
    return _bitmaps(*_recurring_lines(docs, min_chars, min_docs))


def _bitmaps(found: DataFrame, common: DataFrame) -> DataFrame:
    columns = ["doc_id", "line", "n_lines"]
    settled = found.where("open").drop("last_doc").join(common, ["high", "low"]).where("doc_id < last_doc")
    lost = found.where("NOT open AND doc_id < last_doc").select(columns).union(settled.select(columns))

    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, lines: pd.Series) -> pd.Series:
        def pack(n: int, dropped: np.ndarray) -> bytes:
            keep = np.ones(n, bool)
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return pd.Series([pack(n, dropped) for n, dropped in zip(n_lines, lines)], dtype=object)

    by_doc = lost.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped"))
    return by_doc.select("doc_id", F.size("dropped").cast("bigint").alias("n_dropped"), bitmap("n_lines", "dropped").alias("keep"))


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """A text without the lines that its bitmap leaves out; without a bitmap it stays whole."""

    def apply(value: str | None, bits: bytes | None) -> str:
        if bits is None:
            return value or ""
        lines = (value or "").split("\n")
        stays = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines))
        return "\n".join([line for line, stay in zip(lines, stays.tolist()) if stay])

    return pd.Series([apply(value, bits) for value, bits in zip(text, keep)], dtype=object)


def _without_table_lines(table: Broadcast, min_chars: int):
    """Function of ids and texts: the text without the lines that the table gives to a later document, and their number."""

    @F.pandas_udf("text string, n_dropped bigint")
    def apply(doc_id: pd.Series, text: pd.Series) -> pd.DataFrame:
        keys, last_docs = table.value
        rows, places, hashes = _long_lines(text, min_chars)
        at = np.searchsorted(keys, hashes)
        lost = np.flatnonzero((keys[at] == hashes) & (doc_id.to_numpy()[rows] < last_docs[at]))
        kept, n_dropped = [value or "" for value in text], np.bincount(rows[lost], minlength=len(text))
        for row, group in groupby(zip(rows[lost].tolist(), places[lost].tolist()), lambda pair: pair[0]):
            gone = {place for _, place in group}
            kept[row] = "\n".join([line for place, line in enumerate(kept[row].split("\n")) if place not in gone])
        return pd.DataFrame({"text": kept, "n_dropped": n_dropped})

    return apply


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, table_lines: int = TABLE_LINES) -> DataFrame:
    """``docs`` without the lines that many documents share, and with ``n_lines`` (before) and ``n_dropped``.

    :func:`repeated_line_bitmaps` says which lines go. Common lines are far fewer
    than the documents that hold them, so every task gets a table of them and
    the texts stay where they are read. Only if there are more than
    ``table_lines`` are the texts joined to bitmaps of their lines instead; rows
    that share an id must then hold the same text.
    """
    found, common = _recurring_lines(docs, min_chars, min_docs)
    columns = ["high", "low", "last_doc"]
    known = found.where("NOT open").select(columns).distinct().union(common.select(columns)).limit(table_lines + 1).toArrow()
    if known.num_rows <= table_lines:
        high, low, last_docs = (np.append(known[name].to_numpy(), -1) for name in columns)  # a last key of ones only, so that every search ends inside the table
        keys = np.stack([high, low], axis=1).view("S16").ravel()
        order = np.argsort(keys)
        table = docs.sparkSession.sparkContext.broadcast((keys[order], last_docs[order]))
        doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(np.iinfo(np.int64).max))  # without an id no document comes later
        kept = _without_table_lines(table, min_chars)(doc_id, "text")
        marked, text, n_dropped = docs, kept["text"], kept["n_dropped"]
    else:
        marked = docs.join(written(_bitmaps(found, common), "line-bitmaps"), "doc_id", "left")
        text, n_dropped = kept_lines("text", "keep"), F.coalesce("n_dropped", F.lit(0)).cast("bigint")
    return marked.select(
        *[text.alias(name) if name == "text" else name for name in docs.columns],
        F.size(split_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        n_dropped.alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
