"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.components import connected_components
from rentscope.llm.tables import small_batches, written
from rentscope.session import read_table

#: Fingerprints that one index holds at most; a larger bucket is searched in pairs of parts.
INDEX_LIMIT = 1_000_000
FANOUT_BITS = 4
FRONTIER_LIMIT = 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of the word shingles of a text.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set
    if it is set in more than half of the shingles' XXH64 values (seed 42);
    repeated shingles count each time. A text with fewer words than a shingle is
    one shingle; NULL or a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    width = min(shingle_words, len(words))
    joined = memoryview(b" ".join(words))
    slices = map(slice, (ends - lengths)[: len(words) - width + 1].tolist(), (ends - 1)[width - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint's 64 bits are held in a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


class GrayIndex:
    """Hierarchical index over fingerprints in Gray order, searched within buckets.

    Fingerprints that follow each other in Gray order differ in few bits, so a
    run of 16 of them, and of 16 such runs, shares many bits. Each node stores
    the shared bits that its parent does not already store. A search adds up a
    query's differences along the way down and leaves a node, with all below
    it, once they exceed the limit.
    """

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        rank = codes.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.order = np.lexsort((rank, buckets))
        self.codes, buckets = codes[self.order], buckets[self.order]
        self.ends = np.searchsorted(buckets, buckets, side="right")
        self.starts = np.searchsorted(buckets, buckets, side="left")
        ones, zeros, self.levels = self.codes, ~self.codes, []
        while len(ones) > 1:
            cut = np.arange(0, len(ones), 1 << FANOUT_BITS)
            ones, zeros = np.bitwise_and.reduceat(ones, cut), np.bitwise_and.reduceat(zeros, cut)
            self.levels.append((ones, ones | zeros))
        self.labels = np.arange(len(codes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the groups of each pair of positions; a group's label is its lowest position."""
        while len(left):
            a, b = self.labels[left], self.labels[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            parent = np.arange(len(self.labels))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (above := parent[parent]).tobytes() != parent.tobytes():
                parent = above
            self.labels = parent[self.labels]

    def link(self, max_bits: int) -> np.ndarray:
        """Group positions whose fingerprints a chain of close ones connects; returns their labels."""
        near = np.flatnonzero((self.ends[:-1] > np.arange(1, len(self.codes))) & (np.bitwise_count(self.codes[:-1] ^ self.codes[1:]) <= max_bits))
        self.join(near, near + 1)
        start, size = 0, 256
        while start < len(self.codes):
            self._uniform()
            queries = np.arange(start, min(start + size, len(self.codes)))
            found = [pair for level, some in self._by_level(queries) for pair in self._search(level, some, max_bits)]
            if found:
                self.join(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
            start, size = start + size, min(2 * size, 1 << 16)
        return self.labels

    def _uniform(self) -> None:
        """Per node the label that all below it have, or -1: such a node adds nothing to a query of that label."""
        low = high = self.labels
        self.uniform = []
        for _ in self.levels:
            cut = np.arange(0, len(low), 1 << FANOUT_BITS)
            low, high = np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)
            self.uniform.append(np.where(low == high, low, -1))

    def _by_level(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Queries by the level whose nodes are about as large as their bucket."""
        queries = queries[self.ends[queries] > queries + 1]
        sizes = self.ends[queries] - self.starts[queries]
        level = np.clip(np.log2(sizes).astype(int) // FANOUT_BITS, 1, max(len(self.levels), 1))
        for each in np.unique(level):
            yield int(each), queries[level == each]

    def _search(self, level: int, queries: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a later position of its bucket within the limit, in other groups."""
        shift = FANOUT_BITS * level
        first, last = (queries + 1) >> shift, (self.ends[queries] - 1) >> shift
        for some in _parts(last - first + 1):
            at, nodes = _spread(queries[some], first[some], last[some] - first[some] + 1)
            shared, mask = (x[nodes] for x in self.levels[level - 1])
            yield from self._descend(level, at, nodes, np.bitwise_count((self.codes[at] ^ shared) & mask), max_bits)

    def _descend(self, level: int, at: np.ndarray, nodes: np.ndarray, differ: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keep = (differ <= max_bits) & (self.uniform[level - 1][nodes] != self.labels[at])
        at, nodes, differ = at[keep], nodes[keep], differ[keep]
        for some in _parts(np.full(len(at), 1 << FANOUT_BITS)):
            shift = FANOUT_BITS * (level - 1)
            first = np.maximum(nodes[some] << FANOUT_BITS, (at[some] + 1) >> shift)
            last = np.minimum((nodes[some] << FANOUT_BITS) + (1 << FANOUT_BITS) - 1, (self.ends[at[some]] - 1) >> shift)
            counts = last - first + 1
            query, child = _spread(at[some], first, counts)
            above = self.levels[level - 1][1][np.repeat(nodes[some], counts)]
            shared, mask = (x[child] for x in self.levels[level - 2]) if level > 1 else (self.codes[child], ~np.uint64(0))
            total = np.repeat(differ[some], counts) + np.bitwise_count((self.codes[query] ^ shared) & mask & ~above)
            if level > 1:
                yield from self._descend(level - 1, query, child, total, max_bits)
            else:
                close = (total <= max_bits) & (self.labels[query] != self.labels[child])
                yield query[close], child[close]


def _spread(owners: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each owner with the ``counts`` numbers from its ``first`` on."""
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(owners, counts), np.repeat(first, counts) + offsets


def _parts(counts: np.ndarray) -> Iterator[slice]:
    """Slices that spread to about FRONTIER_LIMIT entries each, to bound memory."""
    total, start = np.cumsum(counts), 0
    while start < len(counts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + FRONTIER_LIMIT, side="right")))
        yield slice(start, end)
        start = end


def _bucket_links(max_bits: int, index_limit: int):
    """Function for ``mapInArrow`` over rows sorted by bucket: links of each row to its group's first row."""

    def links(ids: np.ndarray, codes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(codes.view(np.uint64), buckets)
        labels = index.link(max_bits)
        ids = ids[index.order]
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(np.stack([np.asarray(column) for column in batch.columns]))
            rows += batch.num_rows
            if rows >= index_limit:
                table = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(table[2], table[2][-1]))  # the last bucket may go on
                if whole:
                    yield links(*table[:, :whole])
                held, rows = [table[:, whole:]], table.shape[1] - whole
        if rows:
            yield links(*np.concatenate(held, axis=1))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 4, index_limit: int = INDEX_LIMIT) -> DataFrame:
    """Group documents whose fingerprints a chain of close ones connects.

    ``prints`` has ``doc_id`` and ``fingerprint``; the result adds
    ``component_id``, the smallest document id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Rows with a NULL id
    keep their row and never lend their id; an empty table stays empty.

    Equal fingerprints are one entry. The 64 bits are cut into ``max_bits + 1``
    blocks: two close fingerprints agree in at least one of them, so each entry
    goes to one bucket per block and every link shows within a bucket. There a
    Gray-order index finds the links that still join two groups and returns a
    spanning tree, not all pairs. A bucket above ``index_limit`` entries is
    dealt into parts and searched for each pair of parts.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must lie between 0 and 63")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ))
    entries = distinct.where("first_id IS NOT NULL").select("first_id", "fingerprint", F.explode(keys).alias("bucket"))
    large = entries.groupBy("bucket").count().where(F.col("count") > index_limit)
    large = large.select("bucket", F.ceil(F.col("count") * 2 / index_limit).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = entries.join(written(large, "large-buckets"), "bucket", "left").select("*", other.alias("other")).select(
        "first_id", "fingerprint",
        F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least(part, "other"), F.greatest(part, "other"))).alias("bucket"),
    )
    links = cells.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(max_bits, index_limit), "a bigint, b bigint")
    groups = connected_components(links)
    labelled = distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint", "left").select(*prints.columns, "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document, see :func:`link_fingerprints`."""
    return link_fingerprints(written(fingerprint_documents(docs, shingle_words), "simhash"), max_bits)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat a ``doc_id`` are one document and stay or go together; rows
    without an id stay. All columns stay as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = written(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
