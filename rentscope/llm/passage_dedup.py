"""Remove long passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import small_batches, written
from rentscope.session import read_table

#: Words of the phrases that stand for a passage.
PHRASE_WORDS = 8
#: Characters of text that one automaton serves.
SHARD_CHARS = 4_000_000
BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[: len(values) - step], values[step:])
        done += step
    return values


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total, covered, power, size = None, 0, single, 1
    while size <= width:
        if width & size:
            if total is None:
                total = power
            else:  # the longer run comes first
                total = power[: len(power) - covered] * np.uint64(pow(BASE, covered, 1 << 64)) + total[size : size + len(power) - covered]
            covered += size
        power = power[: max(0, len(power) - size)] * np.uint64(pow(BASE, size, 1 << 64)) + power[size:]
        size *= 2
    return total


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def sampled_phrases(words: list[bytes], window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of phrases such that equal windows hold an equal sampled phrase.

    Of all phrases in a window the one with the smallest hash is taken, about one
    in twenty for windows of 50 words.
    """
    if len(words) < window_words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    phrases = _mixed(run_hashes(words, PHRASE_WORDS))
    width = window_words - PHRASE_WORDS + 1
    lowest = np.pad(_sliding(phrases, width, np.minimum), width - 1)
    at = np.flatnonzero(_sliding(lowest, width, np.maximum) == phrases)
    return phrases[at], at


def _sample(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [sampled_phrases(split_words(text), window_words) for text in batch.column(1).to_pylist()]
            docs = np.repeat(np.asarray(batch.column(0)), [len(at) for _, at in found])
            hashes, places = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(docs), pa.array(places.astype(np.int32))], names=["phrase", "doc_id", "at"])

    return run


class PhraseShard:
    """An automaton over the recurring phrases of some documents, which finds all their occurrences."""

    def __init__(self, documents: list[tuple[list[bytes], list[int]]]):
        self.automaton = ahocorasick.Automaton()
        for words, places in documents:
            for at in places:
                phrase = self.as_text(words[at : at + PHRASE_WORDS])
                self.automaton.add_word(phrase, len(phrase))
        self.automaton.make_automaton()

    @staticmethod
    def as_text(words: list[bytes]) -> str:
        """One character per byte, with a space around every word."""
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def windows(self, words: list[bytes], window_words: int) -> np.ndarray:
        """Starts of the windows that hold a recurring phrase."""
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        hits = np.fromiter((end - size + 1 for end, size in self.automaton.iter(self.as_text(words))), np.int64)
        at = np.searchsorted(starts, hits)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.maximum(at + PHRASE_WORDS - window_words, 0), 1)
        np.add.at(change, at + 1, -1)
        return np.flatnonzero(np.cumsum(change)[: len(words) - window_words + 1] > 0)


def _locate(window_words: int):
    """Function for ``mapInArrow`` over ``doc_id, text, places``: candidate windows, shard by shard.

    Of the rows of a window within a shard only those of the smallest document
    are left to compare; the others already have an earlier copy and are lost.
    """

    def shard(rows: list[tuple[int, list[bytes], list[int]]]) -> pa.RecordBatch:
        automaton = PhraseShard([(words, places) for _, words, places in rows])
        starts = [automaton.windows(words, window_words) for _, words, _ in rows]
        hashes = np.concatenate([_mixed(run_hashes(words, window_words)[some]) for (_, words, _), some in zip(rows, starts)])
        docs = np.repeat(np.array([doc for doc, _, _ in rows], np.int64), [len(some) for some in starts])
        order = np.lexsort((docs, hashes))
        hashes, docs, places = hashes[order], docs[order], np.concatenate(starts)[order]
        new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        lost = docs > docs[new][np.cumsum(new) - 1]
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(docs), pa.array(places.astype(np.int32)), pa.array(lost)], names=["window", "doc_id", "start", "lost"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in small_batches(batches):
            for doc, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((doc, split_words(text), places))
                size += len(text)
                if size >= SHARD_CHARS:
                    yield shard(rows)
                    rows, size = [], 0
        if rows:
            yield shard(rows)

    return run


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by window and document, whose window an earlier document has."""
    window, first = None, None
    for batch in batches:
        windows, docs = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        if not len(docs):
            continue
        new = np.append(windows[0] != window, windows[1:] != windows[:-1])
        firsts = np.append([] if new[0] else [first], docs[new]).astype(np.int64)
        firsts = firsts[np.cumsum(new) - new[0]]
        window, first = windows[-1], firsts[-1]
        yield batch.select(["doc_id", "start"]).filter(pa.array(docs > firsts))


def repeated_windows(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """``doc_id, starts``: where windows begin that a document with a smaller id also has.

    Phrases are sampled so that equal windows hold an equal one. Those that occur
    in two or more documents are confirmed as recurring. Documents that hold any
    are dealt into shards; each shard compiles its recurring phrases into an
    automaton and streams its documents through it. Only windows around a hit are
    compared, by 64-bit hashes. A shard sends one document's rows per window, so
    a passage in a third of all documents is no large group.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    phrases = written(rows.mapInArrow(_sample(window_words), "phrase bigint, doc_id bigint, at int"), "phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    recurring = written(recurring, "recurring")  # on its own, so that Spark can split the rows of a very common phrase
    places = written(phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("at").alias("places")), "recurring-phrases")
    found = written(rows.join(places, "doc_id").mapInArrow(_locate(window_words), "window bigint, doc_id bigint, start int, lost boolean"), "windows")
    compared = found.where("NOT lost").select("window", "doc_id", "start").repartition("window").sortWithinPartitions("window", "doc_id")
    lost = compared.mapInArrow(_later_copies, "doc_id bigint, start int").union(found.where("lost").select("doc_id", "start"))
    return lost.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word that lies in a window of words which a document with a smaller id also has.

    Returns ``doc_id, n_words, n_removed, kept``, with the other words joined by
    single spaces. All windows are judged on the input. A NULL text has no words;
    rows without an id stay whole, and rows that share an id are one document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = split_words(text)
                change = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at = np.asarray(starts.values)
                    at = at[at + window_words <= len(words)]
                    change[at] += 1
                    np.add.at(change, at + window_words, -1)
                gone = np.cumsum(change)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out]).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    starts = written(repeated_windows(docs, window_words), "repeated-windows")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(starts, "doc_id", "left")
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages of 50 or more, and a digest of the rest."""
    rows = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
