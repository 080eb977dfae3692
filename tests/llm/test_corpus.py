"""Corpus operators against plain restatements of what they compute, on small made-up texts."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from rentscope.llm import (
    decontamination, fingerprints, line_dedup, mixing, passage_dedup, personal_data, quality, simhash, token_files,
)
from rentscope.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, bucket string, component_id string"


def texts():
    """Random word sequences, near and exact copies, shared passages and lines, and odd rows."""
    random = np.random.default_rng(5)
    vocabulary = [f"wörd{i}" if i % 9 == 0 else f"Word{i}" for i in range(4000)]

    def words(n):
        return [vocabulary[i] for i in random.integers(0, len(vocabulary), n)]

    passage, line = words(70), "  The very same footer line that stands on every single page  "
    out = []
    for i in range(60):
        body = words(int(random.integers(60, 200)))
        if i % 4 == 0:
            body[10:10] = passage[: 50 + i % 21]
        text = " ".join(body[:40]) + "\n" + " ".join(body[40:])
        out.append(text + "\n" + line.upper() if i % 5 == 0 else text)
    out += [out[3], out[3] + " end", out[7], None, "", " \n\t ", "one", "two words", "x " * 300, "ends with spaces  \n\n"]
    return [(i * 3 + 1, text) for i, text in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["a", "b", None][i % 3 if i % 2 else 0], len(text or ""), "x", "y") for i, text in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 60), (None, 3), (70, 75), (75, 71)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 61: 60, 75: 70, 71: 70}


def _groups(codes, max_bits):
    parent = list(range(len(codes)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(codes))]


def test_simhash_matches_bit_counts():
    for text in ["", None, "One", "a b c", "A b\tC d\ne  f é É g"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.simhash(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("index_limit", [1_000_000, 20])
def test_linked_fingerprints_match_all_pairs(spark, index_limit):
    random = np.random.default_rng(3)
    codes = [int(x) for x in random.integers(0, 2**63, 12)]
    codes = [codes[i % 12] ^ sum(1 << int(b) for b in random.integers(0, 64, i % 6)) for i in range(150)] + [0, 0]
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    got = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint"), 4, index_limit)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(_groups(codes, 4)))


def test_one_document_of_each_group_stays(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and simhash.drop_near_duplicates(empty).count() == 0
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {10, 22} <= ids and not {181, 187} & ids


def test_repeated_lines(docs, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    marked = docs.select("doc_id", "text").join(line_dedup.repeated_line_bitmaps(docs), "doc_id", "left")
    got = {r.doc_id: r.kept for r in marked.select("doc_id", line_dedup.kept_lines("text", "keep").alias("kept")).collect()}
    for i, text in texts():
        lines = [x for x in (text or "").split("\n") if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert got[i] == "\n".join(lines)
    assert line_dedup.repeated_line_bitmaps(empty).count() == 0


def test_texts_stay_in_place_while_few_lines_are_common(spark, docs, empty):
    odd = spark.createDataFrame([(None, "The very same footer line that stands on every single page\nend"), (2**62, None)], "doc_id bigint, text string")
    docs = docs.select("doc_id", "text").union(odd)
    bitmaps = docs.join(line_dedup.repeated_line_bitmaps(docs), "doc_id", "left")
    rest, n_lines = line_dedup.kept_lines("text", "keep"), F.size(line_dedup.split_lines(F.col("text")))
    expected = sorted(repr(tuple(row)) for row in bitmaps.select("doc_id", rest, n_lines, F.coalesce("n_dropped", F.lit(0))).collect())
    for table_lines, is_joined in (line_dedup.TABLE_LINES, False), (0, True):
        kept = line_dedup.drop_repeated_lines(docs, table_lines=table_lines)
        assert ("Join" in kept._jdf.queryExecution().optimizedPlan().toString()) == is_joined
        assert sorted(repr(tuple(row)) for row in kept.collect()) == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for i, text in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [" ".join(words[j : j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, window in enumerate(windows) if window in seen for k in range(j, j + 50)}
        seen |= set(windows)
        expected[i] = (len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone))
    got = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_benchmark_items_are_found_whatever_case_and_marks(spark, docs, empty):
    whole = dict(texts())
    items = [(1, whole[13].upper()), (2, " ".join(whole[16].split()[:20])), (3, "never seen in any of the texts at all"), (4, None), (5, " ".join(whole[16].split()[5:8])), (6, "never seen"), (None, "")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, table).collect()}
    assert got == {(13, 1), (16, 2), (16, 5)}
    assert decontamination.drop_contaminated(docs, table).count() == docs.count() - 2
    assert decontamination.find_benchmark_items(empty, table).count() == 0
    assert decontamination.find_benchmark_items(docs, table.limit(0)).count() == 0


def test_contained_shares_match_a_full_comparison(spark):
    random = np.random.default_rng(8)
    items = [(i, [f"w{w}" for w in random.integers(0, 300, n)]) for i, n in enumerate([1, 3, 4, 5, 6, 9, 9, 14, 24, 60, 60])]
    docs = [(-1, ["w1", "w2"]), (-2, [])]
    for doc in range(120):  # each holds a part of some items, with a word changed here and there
        words = []
        for i in random.integers(0, len(items), 3):
            part = items[i][1][: random.integers(1, 70)]
            words += [w if random.random() > 0.03 else "changed" for w in part] + [f"w{w}" for w in random.integers(300, 900, 5)]
        docs.append((doc, words))

    def runs(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = {}
    for item, words in items:
        n = min(5, len(words))
        for doc, text in docs:
            share = len(runs(words, n) & runs(text, n)) / len(runs(words, n))
            if share >= 0.8:
                expected[doc, item] = share
    tables = [spark.createDataFrame([(i, " ".join(words)) for i, words in rows], f"{key} bigint, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_benchmark_items(*tables).collect()}
    assert got == pytest.approx(expected) and any(share < 1 for share in got.values())


def test_fingerprints_estimate_and_merge(spark):
    pairs = [("a b c d e f g h", "a b c d e f g x"), ("", ""), (None, "a b"), ("a b", "A  b")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    got = rows.select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(fingerprints.merge(F.col("a"), F.col("b")))).collect()
    assert [tuple(r) for r in got] == [(0.6, 0.75, 5.0), (1.0, 1.0, 0.0), (0.0, 1.0, 1.0), (1.0, 1.0, 1.0)]


@pytest.mark.parametrize("shares", [{"a": 1, "b": 1, "c": 1}, {"a": 700, "b": 299, "c": 1}, {"a": 3, "b": 5, "c": 9}])
def test_every_prefix_of_the_pattern_is_fair(shares):
    pattern, n = mixing.fair_pattern(shares), sum(shares.values())
    for source, share in shares.items():
        taken = np.cumsum([x == source for x in pattern])
        assert taken[-1] == share and np.abs(taken - np.arange(1, n + 1) * share / n).max() < 1


def test_mix_keeps_every_document_and_slot(docs, empty):
    phases = mixing.plan_phases({"a": 5000, "b": 70, "c": 900}, {"a": 1, "b": 1})
    slots = np.concatenate([mixing.slots_of(phases, s, np.arange(n)) for s, n in {"a": 5000, "b": 70, "c": 900}.items()])
    assert sorted(slots) == list(range(5970))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=str) == sorted(docs.collect(), key=str)
    assert mixing.mix_documents(empty).count() == 0


@pytest.mark.parametrize("max_blocks", [10**6, 40])
def test_every_document_stands_in_its_block(docs, max_blocks):
    """The places and slots worked out in plain Python; a small plan has longer blocks."""
    rows = mixing.schedule_documents(docs, ["doc_id"], {"a": 2, "b": 1, "": 1}, 100, max_blocks).orderBy("slot", "place").collect()
    lengths = {row.doc_id: (row.source or "", row.n_chars + 1) for row in docs.collect()}
    assert sorted(row.row.doc_id for row in rows) == sorted(lengths)
    size = max(100, -(-sum(n for _, n in lengths.values()) // max_blocks))
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.source, row.place)):
        source, length = lengths[row.row.doc_id]
        assert (row.source, row.place, row.block) == (source, ends[source], ends[source] // size)
        ends[source] += length
    phases = mixing.plan_phases({source: -(-end // size) for source, end in ends.items()}, {"a": 2, "b": 1, "": 1})
    assert [row.slot for row in rows] == [int(mixing.slots_of(phases, row.source, np.array([row.block]))[0]) for row in rows]


@pytest.mark.parametrize("weights", [{"a": 203.4, **{f"s{i}": 41.93 for i in range(19)}}, {"a": 1, "b": 0.0005}, {f"s{i}": 1 + i % 7 for i in range(1200)}])
def test_mix_stays_within_a_block_of_unrounded_weights(weights):
    total = sum(weights.values())
    blocks = {source: 20 + int(20_000 * weight / total) for source, weight in weights.items()}
    phases = mixing.plan_phases(blocks, weights)
    slots = {source: mixing.slots_of(phases, source, np.arange(n)) for source, n in blocks.items()}
    assert sorted(np.concatenate(list(slots.values()))) == list(range(sum(blocks.values())))
    shared = min(n / weights[source] for source, n in blocks.items()) * total  # until the first source runs out
    for source, taken in slots.items():
        taken, target = taken[taken < int(shared)], weights[source] / total
        number = np.arange(len(taken))
        assert (number + 1 - (taken + 1) * target < 1.001).all() and (taken * target - number < 1.001).all()


def test_personal_data_and_revealing_terms(spark):
    # All names, addresses and numbers are made up for this test.
    rows = [(i, f"{pad} write to zorblax at a.b@mail.example.com {pad} today") for i, pad in enumerate(["red", "green", "blue", "grey"])]
    rows += [(10, "zorblax was here"), (11, "ip 10.0.0.1 and 999.1.1.1 call +1 (375) 555-0101 card 4111 1111 1111 1111"), (12, None), (13, "7" * 5000)]
    rows += [(20 + i, "nothing to see at all, write today") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    spans = personal_data.find_personal_data(table)
    whole = dict(rows)
    found = {(r.doc_id, r.kind, whole[r.doc_id][r.start : r.end]) for r in spans.collect()}
    assert {(10, "term", "zorblax"), (0, "email", "a.b@mail.example.com"), (11, "ip", "10.0.0.1")} <= found
    assert {(11, "phone", "+1 (375) 555-0101"), (11, "card", "4111 1111 1111 1111")} <= found
    assert not any(doc >= 12 or "999" in value for doc, _, value in found)
    assert personal_data.find_personal_data(table.limit(0)).count() == 0
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table.withColumn("_spans", F.lit(1)), spans).collect()}
    assert clean[10] == " was here" and clean[11] == "ip [IP] and 999.1.1.1 call [PHONE] card [CARD]" and clean[12] is None


def test_names_reveal_an_address_wherever_they_stand_with_it(spark):
    # All names and addresses are made up for this test.
    far = "some more words " * 20
    rows = [(i, f"{far} Qo {far} same footer: vexley, x.y@mail.example.com") for i in range(4)]
    rows += [(10 + i, f"mirabo {far} p.q@mail.example.com {'now' if i else 'then'}") for i in range(2)]
    rows += [(20, "vexley and qo met mirabo"), (21, "onlyhere r.s@mail.example.com")]
    rows += [(30 + i, f"some more words of the same mail, example.com, now and then a footer{i} footer") for i in range(200)]
    spans = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("kind = 'term'")
    found = {(r.doc_id, r.value, r.start) for r in spans.collect()}
    assert {(20, "vexley", 0), (20, "qo", 11), (20, "mirabo", 18), (0, "Qo", len(far) + 1)} <= found
    assert not {value for _, value, _ in found} & {"onlyhere", "some", "footer", "mail"}


def test_quality_model_on_unseen_documents(spark):
    random = np.random.default_rng(1)
    syllables = ["ba", "ke", "lo", "mi", "tu", "ra"]

    def text(good):
        words = ["".join(random.choice(syllables, 3)) for _ in range(200)]
        return " ".join(words if good else words[:120] + [word.upper() + "!!" for word in words[120:]])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(table, table.where("doc_id < 200"))
    right = table.where("doc_id >= 200").where((quality.quality_score(model) >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 95
    assert quality.keep_good_documents(table, table.limit(0)).count() == 300


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    direct = token_files.Tokenizer.from_file(tokenizer)
    expected = {i: [*direct.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts()}
    assert {r.doc_id: r.tokens for r in spark.read.parquet(path).collect()} == expected
    start = 0
    for row in token_files.read_token_index(spark, path).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, len(expected[row.doc_id]))
        start += row.n_tokens
    token_files.write_token_files(empty, path + "-empty", tokenizer, end_id=2)
    assert token_files.read_token_index(spark, path + "-empty").count() == 0


def test_pieces_are_encoded_like_whole_texts():
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder = token_files.PieceEncoder(open(tokenizer, encoding="utf-8").read())
    odd = ["", " ", "a  b", " a\n b \n\n c", "x<|endoftext|> y", "\nBar", "a\n\n\nb", "a \nb", "a\t\n\nb", "it's 's", "é\u0085 b", "a\n\n", "a. b.\n\nc", "dogs' 's", "\na.", "b!x<|endoftext|>."]
    whole = encoder.tokenizer.encode_batch(odd, add_special_tokens=False)
    assert [list(ids) for ids in encoder.encode(pa.array(odd))] == [encoding.ids for encoding in whole]


def test_remembered_pieces_take_little_memory(monkeypatch):
    """Texts of ever new words, built for the test, with a few that come back."""
    monkeypatch.setattr(token_files, "CACHED_PIECES", 3000)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder = token_files.PieceEncoder(open(tokenizer, encoding="utf-8").read())
    for batch in range(8):
        texts = [" ".join(f"the word{batch}x{i}y{j}, and" for j in range(100)) for i in range(10)]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [list(ids) for ids in encoder.encode(pa.array(texts))] == [encoding.ids for encoding in whole]
        assert len(encoder.pieces) < 3000 + 1100 and encoder.pieces.nbytes + encoder.ids.nbytes < 100 * len(encoder.pieces) + 1000
    assert "the" in encoder.pieces.to_pylist()


def test_parts_are_ordered_by_number(spark):
    names = [f"part-{number:05d}-a.parquet" for number in (0, 2, 99_999, 100_000, 1_000_000)]
    files = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert [r.name for r in files.orderBy(token_files.part_number(F.col("name"))).collect()] == names
