"""Group the spelling variants of a vocabulary under their most frequent forms.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Then the first or the second half of a word stands unchanged in
its near word, at the same end. Every word is therefore sent to the tasks that
hold the words sharing one of its halves. Each task indexes its words so that a
pattern can grow in both directions, matches the known half exactly, and goes
on across the other half with one error allowed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import small_batches, written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000

#: Words that may share a half before it is cut into blocks, and characters that a group of halves has on average.
BLOCK_WORDS = 20_000
BLOCK_CHARS = 200_000
#: Words looked up at a time.
BATCH_WORDS = 4_096

FOUND = "word string, n_near bigint, form_n bigint, form string"


class WordIndex:
    """Distinct words between delimiters, indexed forwards and backwards.

    A pattern is kept as two ranges of equal size: of the text's rotations that
    start with it, and of the reversed text's rotations that start with its
    reverse. Growing the pattern at either end narrows both.
    """

    def __init__(self, words: list[str], alphabet: np.ndarray):
        lengths = np.array([len(word) for word in words])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.text = np.insert(letters_of(words, alphabet), starts, 0)
        self.word_starts = starts + np.arange(len(words))
        self.order = _sorted_rotations(self.text)
        self.left = _counts_below(self.text, self.order, len(alphabet) + 1)
        backwards = self.text[::-1]
        self.right = _counts_below(backwards, _sorted_rotations(backwards), len(alphabet) + 1)

    def words_at(self, rows: np.ndarray) -> np.ndarray:
        """Numbers of the words whose delimiters begin the given rotations."""
        return np.searchsorted(self.word_starts, self.order[rows])


def letters_of(words: list[str], alphabet: np.ndarray) -> np.ndarray:
    """All characters of the words in a row, as their places in the alphabet, from 1."""
    return np.searchsorted(alphabet, _code_points(words)) + 1


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Starts of the text's rotations in their order; no two are equal, as no word is repeated."""
    rank, ranks, known = text.astype(np.int64), int(text.max()) + 1, 1
    while True:
        if ranks * ranks < 2**62:  # a number still has room for twice as many characters
            rank = rank * ranks + np.roll(rank, -known)
            ranks, known = ranks * ranks, known * 2
            continue
        order = np.argsort(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(rank[order]) != 0)])
        ranks = int(rank[order[-1]]) + 1
        if ranks == len(text):
            return order


def _counts_below(text: np.ndarray, order: np.ndarray, letters: int) -> np.ndarray:
    """How many of the first i rotations are preceded by a letter smaller than c, for every i and c."""
    before = text[order - 1]
    counts = np.zeros((letters + 1, len(text) + 1), np.int32)
    for letter in range(letters + 1):
        np.cumsum(before < letter, out=counts[letter, 1:])
    return np.ascontiguousarray(counts.T)


def _grow(counts: np.ndarray, state: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
    """Patterns (query, range on this side, range on the other side, size) with a letter added on this side."""
    query, near, far, size = state
    low, high = counts[near, letter], counts[near + size, letter]
    low_next, high_next = counts[near, letter + 1], counts[near + size, letter + 1]
    grown = np.stack([query, counts[-1, letter] + low_next - low, far + high - low, high_next - high - low_next + low])
    return grown


def _found(state: np.ndarray) -> np.ndarray:
    return state[:, state[3] > 0]


def one_error_matches(exact_side: np.ndarray, error_side: np.ndarray, letters: np.ndarray, half: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexed words that equal a query in its first ``half`` letters and differ by one error after them.

    ``letters`` holds all queries in a row. The known half is matched from its
    last letter to the word's start, then the pattern grows the other way. Each
    pair is found once: a letter is never inserted before an equal one, and
    only the last of equal neighbours is deleted. Returns query numbers and ranges.
    """
    begin = np.cumsum(length) - length
    queries = np.arange(len(length))
    rotations = len(exact_side) - 1
    state = np.stack([queries, queries * 0, queries * 0, queries * 0 + rotations])
    for step in range(int(half.max())):
        short = half[state[0]] <= step
        rest = state[:, ~short]
        rest = _grow(exact_side, rest, letters[(begin + half)[rest[0]] - 1 - step])
        state = np.concatenate([state[:, short], _found(rest)], axis=1)
    clean = _found(_grow(exact_side, state, 0))[[0, 2, 1, 3]]  # from here on, the other side grows

    broken, matches = clean[:, :0], []
    place = begin + half
    end = begin + length
    padded = np.append(letters, 0)
    while clean.shape[1] or broken.shape[1]:
        at, stop = place[clean[0]], end[clean[0]]
        ended = at == stop
        expected = np.where(ended, 0, padded[at])
        # Any other letter: it is either inserted here or replaces the expected one.
        low, high = error_side[clean[1]], error_side[clean[1] + clean[3]]
        sizes = np.diff(high - low, axis=1)
        sizes[:, 0] = 0
        sizes[np.arange(len(at)), expected] = 0
        row, letter = np.nonzero(sizes)
        other = np.stack([
            clean[0, row], error_side[-1, letter] + low[row, letter + 1] - low[row, letter],
            clean[2, row] + high[row, letter] - low[row, letter], sizes[row, letter],
        ])
        replaced = other[:, ~ended[row]]
        following = padded[np.minimum(at + 1, len(letters))]
        omitted = clean[:, ~ended & ((at + 1 == stop) | (following != expected))]
        clean = _found(_grow(error_side, clean[:, ~ended], expected[~ended]))

        broken = np.concatenate([broken, other], axis=1)
        at = place[broken[0]]
        ended = at == end[broken[0]]
        matches.append(_found(_grow(error_side, broken[:, ended], 0)))
        broken = _found(_grow(error_side, broken[:, ~ended], padded[at[~ended]]))
        broken = np.concatenate([broken, replaced, omitted], axis=1)
        place = place + 1
    return np.concatenate(matches, axis=1)


def near_words(index: WordIndex, words: list[str], alphabet: np.ndarray, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the queries and of the indexed words near to them that share the given half.

    The search by second halves leaves out words that also share the first
    half, as the other search finds them.
    """
    letters = letters_of(words, alphabet)
    length = np.array([len(word) for word in words])
    half = length // 2
    if first_half:
        query, _, rows, _ = one_error_matches(index.left, index.right, letters, half, length)
        return query, index.words_at(rows)
    backwards = letters_of([word[::-1] for word in words], alphabet)
    query, rows, _, _ = one_error_matches(index.right, index.left, backwards, length - half, length)
    found = index.words_at(rows)
    begin, at = (np.cumsum(length) - length)[query], index.word_starts[found] + 1
    shared = np.arange(len(query))
    for step in range(int(half.max())):
        going_on = half[query[shared]] > step
        equal = ~going_on
        equal[going_on] = letters[begin[shared[going_on]] + step] == index.text[(at[shared[going_on]] + step) % len(index.text)]
        shared = shared[equal]
    keep = np.ones(len(query), bool)
    keep[shared] = False
    return query[keep], found[keep]


def _look_up(indexed: pd.DataFrame, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
    indexed = indexed.drop_duplicates("word").sort_values("word")
    words, n = indexed["word"].tolist(), indexed["n"].to_numpy()
    alphabet = np.unique(np.concatenate([_code_points(words), _code_points(queries["query"].tolist())]))
    index = WordIndex(words, alphabet)
    for first_half, part in queries.groupby("first_half"):
        for start in range(0, len(part), BATCH_WORDS):
            batch = part["query"].iloc[start : start + BATCH_WORDS].tolist()
            query, found = near_words(index, batch, alphabet, bool(first_half))
            order = np.lexsort([found, -n[found], query])
            query, best, near = np.unique(query[order], return_index=True, return_counts=True)
            best = found[order][best]
            yield pd.DataFrame({"word": [batch[i] for i in query], "n_near": near, "form_n": n[best], "form": [words[i] for i in best]})


def _search_group(indexed: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Near words of the queries among the indexed words of one group; a block of a common half may lack either."""
    found = [] if indexed.empty or queries.empty else list(_look_up(indexed, queries))
    types = {"word": object, "n_near": "int64", "form_n": "int64", "form": object}
    return (pd.concat(found) if found else pd.DataFrame(columns=list(types))).astype(types)


def _half(word: Column, first: bool, letters: Column) -> Column:
    """The first ``letters`` characters, or the last ones, marked by side."""
    return F.concat(F.lit("<"), F.substring(word, F.lit(1), letters)) if first else F.concat(F.lit(">"), F.right(word, letters))


def _halves(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each word by the halves of words that may be near to it, and by its own two halves."""
    length, word = F.length("word"), F.col("word")

    def halves_at(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        return [_half(word, True, first), _half(word, False, (size - first).cast("int"))]

    possible = F.array_distinct(F.array(*(half for change in (-1, 0, 1) for half in halves_at(length + change))))
    indexed = words.select("word", "n", F.explode(possible).alias("half"))
    own = F.array(*halves_at(length))
    return indexed, words.select(F.col("word").alias("query"), F.explode(own).alias("half")).withColumn("first_half", F.startswith("half", F.lit("<")))


def near_word_summary(words: DataFrame) -> DataFrame:
    """Per word with near words: how many, and the most frequent one (ties: the first in code-point order).

    Halves are dealt to groups of bounded size. A half that more than
    ``BLOCK_WORDS`` words share is cut into blocks, and each block of queries
    meets each block of words.
    """
    indexed, queries = _halves(words)
    chars = words.agg(F.coalesce(F.sum(4 * (F.length("word") + 1)), F.lit(0))).first()[0]
    groups = chars // BLOCK_CHARS + 1
    large = indexed.groupBy("half").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def dealt(rows: DataFrame, word: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(word), F.col("blocks")).cast("int")
        rows = rows.join(large, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        rows = rows.withColumn(own, block).withColumn(other, every)
        alone = F.concat_ws("/", "half", "of_words", "of_queries")
        group = F.when(F.col("blocks") > 1, alone).otherwise(F.pmod(F.xxhash64("half"), F.lit(groups)).cast("string"))
        return rows.withColumn("group", group)

    indexed = dealt(indexed, "word", "of_words", "of_queries").select("group", "word", "n")
    queries = dealt(queries, "query", "of_queries", "of_words").select("group", "query", "first_half")
    found = indexed.groupBy("group").cogroup(queries.groupBy("group")).applyInPandas(
        lambda words, queries: _search_group(words, queries), FOUND
    )
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; each round doubles the steps taken."""
    links = written(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def count_words(docs: DataFrame, respell: Callable[[int, list[str]], Iterable[str]] | None = None) -> DataFrame:
    """Runs of letters in the texts, A to Z in lower case, as ``word`` and partial counts ``n``.

    ``respell`` may change the words of a document, given its ``doc_id``, before
    they are counted. A NULL text has no words. Every task adds its words up,
    and passes them on when it holds too many distinct ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = WORD.findall((text.as_py() or b"").lower().decode())  # of bytes, only A to Z change
                held.update(words if respell is None else respell(doc_id, words))
            if len(held) > HELD_WORDS:
                yield _counts_batch(held)
                held = Counter()
        yield _counts_batch(held)

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")


def _counts_batch(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def vocabulary(counts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Add up the counts ``n`` of each distinct ``word``; short, rare and NULL ones are left out."""
    long_enough = counts.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Tie every word to the near word that it is probably a variant of.

    ``words`` has distinct words of two or more characters in ``word`` and
    their number in ``n``, as :func:`vocabulary` gives them; other columns are
    ignored, and so are rows with a NULL. ``form`` is the near word of largest
    ``n`` (ties: the first in code-point order) if that is at least
    ``dominance`` times the word's own, ``form_n`` its number, ``root`` what
    following the forms leads to (the word itself if it has none) and
    ``n_near`` the number of near words. An empty table gives an empty table.
    """
    words = written(words.select("word", "n").dropna(), "vocabulary")
    near = near_word_summary(words)
    is_form = F.col("form_n") >= dominance * F.col("n")
    tied = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    tied = written(tied, "forms")
    roots = _roots(tied.where("form IS NOT NULL"))
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
