"""Token ids of a corpus in Parquet files that allow selective reads."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.tables import scratch_path, small_batches
from rentscope.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces above which a worker forgets those that it has not met for the longest time.
CACHED_PIECES = 500_000
#: The same for the memory that the pieces take.
CACHED_BYTES = 64 << 20
#: Texts that are encoded at a time.
BATCH_ROWS = 1024
#: A piece that was cut where the tokenizer starts a word.
WORD_START = re.compile(r"[ \n]?\S")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of its words.

    Such a tokenizer always starts a new word at a space or line feed that a
    visible character follows, so the ids of a text are those of its pieces, cut
    there, one after the other. Each distinct piece of a batch is looked up once.
    New pieces go through the tokenizer together; each id stands for a known
    number of bytes, which tells where a piece's ids end. A text with other uses
    of the space, or with a special token, is encoded as a whole. The pieces and
    their ids are kept in Arrow arrays, a tenth of the size of Python objects.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(token.content) for token in added) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a vocabulary entry has one character per byte
        # The first piece of a text that starts with a space or line feed, or is empty, has no ids. It always stays.
        self.pieces = pa.array([" "], pa.string())
        self.ids = pa.array([[]], pa.list_(pa.int32()))
        #: Whether texts with this piece have to be encoded as a whole.
        self.unknown = np.array([False])
        #: The number of the last batch that had this piece.
        self.last_met = np.array([0])
        self.batches = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; there must be one text at least, and no NULL."""
        cut = pc.split_pattern(pc.replace_substring_regex(texts, r"\n(\S)", " \n\\1"), " ")
        first = np.asarray(cut.offsets)[:-1]
        words = cut.values.dictionary_encode()
        place = np.array(words.indices)
        place[first] = len(words.dictionary) + np.arange(len(first))
        starts = [" " + piece for piece in cut.values.take(pa.array(first)).to_pylist()]  # no other piece holds a space, so this marks a text's first one
        place = self._find(pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array(starts, pa.string())]))[place]

        joined = np.asarray(self.ids.take(pa.array(place)).flatten())
        sizes = np.diff(np.asarray(self.ids.offsets))[place]
        out = np.split(joined, np.cumsum(np.add.reduceat(sizes, first))[:-1])
        for i in np.flatnonzero(np.logical_or.reduceat(self.unknown[place], first)).tolist():
            out[i] = self._whole(texts[i].as_py())
        return out

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Where each piece is kept; new ones are added."""
        if len(self.pieces) > CACHED_PIECES or self.pieces.nbytes + self.ids.nbytes > CACHED_BYTES:
            self._forget()
        place = np.array(pc.index_in(pieces, value_set=self.pieces).fill_null(-1))
        missing = place < 0
        if missing.any():
            asked = pieces.filter(pa.array(missing))
            new = asked.unique()
            place[missing] = len(self.pieces) + np.asarray(pc.index_in(asked, value_set=new))
            self._learn(new)
        self.batches += 1
        self.last_met[place] = self.batches
        return place

    def _forget(self) -> None:
        """Keep the half of the pieces that were met last."""
        keep = np.sort(np.append(0, 1 + np.argsort(-self.last_met[1:], kind="stable")[: len(self.pieces) // 2]))
        self.pieces, self.ids = self.pieces.take(pa.array(keep)), self.ids.take(pa.array(keep))
        self.unknown, self.last_met = self.unknown[keep], self.last_met[keep]

    def _learn(self, new: pa.Array) -> None:
        """Add pieces that are not kept yet."""
        pieces = new.to_numpy(zero_copy_only=False).tolist()
        alone = np.fromiter((match is not None for match in map(WORD_START.match, pieces)), bool, len(pieces))
        if self.special.search("\n".join(pieces)):
            alone &= [not self.special.search(piece) for piece in pieces]
        words = list(compress(pieces, alone.tolist()))
        parts = [self._apart(words[start : start + 4096]) for start in range(0, len(words), 4096)]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[alone] = np.concatenate([some for _, some in parts]) if parts else 0
        values = np.concatenate([ids for ids, _ in parts]) if parts else np.zeros(0, np.int32)
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))
        self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, ids])
        self.unknown = np.append(self.unknown, ~alone)
        self.last_met = np.append(self.last_met, np.zeros(len(pieces), np.int64))

    def _apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has."""
        # A text's first piece has no space before it; a line feed, whose id is cut off, starts its word instead.
        is_first = np.array([piece[0] == " " for piece in pieces])
        words = ["\n" + piece[1:] if piece[0] == " " else piece if piece[0] == "\n" else " " + piece for piece in pieces]
        ids = self._whole("".join(words))
        ends = np.cumsum([len(word.encode()) for word in words])
        at = np.append(0, np.cumsum(self.id_bytes[ids]))
        start, end = np.searchsorted(at, np.append(0, ends[:-1]) + is_first), np.searchsorted(at, ends)
        return np.delete(ids, start[is_first] - 1), end - start

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return PieceEncoder(tokenizer_json)


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """How many ids a text has in token files, with its end id; a NULL text counts as empty."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_json)
        parts = (texts.slice(start, BATCH_ROWS).fill_null("") for start in range(0, len(texts), BATCH_ROWS))
        return pa.array([len(ids) + 1 for part in parts for ids in encoder.encode(part)], pa.int64())

    return count(text)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    order_by: tuple[str | Column, ...] = ("doc_id",),
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Write ``doc_id, n_tokens, tokens`` of every document to Parquet files under ``path``.

    Each document's ids end with ``end_id``. A NULL text counts as empty, rows
    that repeat are written as often as they come, an empty table gives no rows
    and other columns are left out. Files follow each other in the order of
    ``order_by`` (NULL first), and so do the rows in each file.

    ``tokens`` is dictionary-encoded, which packs each id into as many bits as
    the vocabulary needs; the two numbers are delta-encoded. Small pages with
    page indexes let a reader fetch some documents, or only the lengths,
    without the other tokens. The tokenizer's file is read on the driver only.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], np.int32)
        for batch in small_batches(batches, BATCH_ROWS):
            ids = encoder.encode(batch.column(1).fill_null(""))
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
            values = np.concatenate([part for some in ids for part in (some, end)])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "n_tokens", "tokens"],
            )
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    order = [F.col(key) if isinstance(key, str) else key for key in order_by]
    names = [f"order_{i}" for i in range(len(order))]
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *(key.alias(name) for key, name in zip(order, names))
    )
    in_order = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    (
        in_order.mapInArrow(run, "doc_id bigint, n_tokens bigint, tokens array<int>")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .parquet(path)
    )


def part_number(file_name: Column) -> Column:
    """The number in the name of a stored part; beyond 99,999 parts, names no longer sort by it."""
    return F.regexp_extract(file_name, r"part-(\d+)", 1).try_cast("bigint")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: where its ids start in the whole sequence, how many, and their CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit numbers. Starts
    add the totals of the files before to a running sum within the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            offsets = np.asarray(tokens.offsets)
            values = np.asarray(tokens.values).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["file", "row", "doc_id", "n_tokens", "ids_crc32"],
            )

    schema = "doc_id bigint, n_tokens bigint, tokens array<int>"
    stored = spark.read.schema(schema).parquet(path)
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    rows = stored.select(*place, "doc_id", "tokens").mapInArrow(run, "file string, row bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    totals = stored.select(place[0], "n_tokens").groupBy("file").agg(F.sum("n_tokens").alias("total"))
    in_order = Window.orderBy(part_number(F.col("file")), "file")
    files = totals.select("file", (F.sum("total").over(in_order) - F.col("total")).alias("before"))
    running = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row"))
    return rows.withColumn("running", running).join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("running") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files in ascending ``doc_id`` and return their index."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), end_id=2)
    return read_token_index(spark, path)
