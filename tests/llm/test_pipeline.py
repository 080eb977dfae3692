"""The whole corpus run over made-up documents of two kinds, with copies and benchmark text among them."""

import numpy as np
import pytest

import corpus_pipeline

GOOD = "the study measured rent changes across several cities and found that careful methods gave stable results".split()
BAD = "click buy cheap win free prize now hot deal offer bonus cash casino spin".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(8)

    def text(words, n=80):
        return " ".join(f"{word}{rng.integers(0, 30)}" if i % 3 == 0 else word for i, word in enumerate(rng.choice(words, n)))

    item = "which river flows through the old capital of the northern province before it meets the sea"
    rows = [(i, text(GOOD if i % 3 else BAD), "web" if i % 2 else "books") for i in range(300)]
    rows += [(300, rows[1][1], "web"), (301, rows[1][1], "copies"), (302, f"{text(GOOD)} {item} {text(GOOD)}", "web")]
    labels = [(i, int(i % 3 > 0)) for i in range(0, 300, 2)]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(i, words, source, len(words)) for i, words, source in rows], "doc_id bigint, text string, source string, n_chars bigint")
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_run_keeps_clean_documents_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert sorted(row.doc_id for row in rows) == [i for i in range(300) if i % 3]
    assert [row.start for row in rows] == np.cumsum([0] + [row.n_tokens for row in rows[:-1]]).tolist()


def test_budget_adds_up_to_the_token_files(spark, folder):
    rows = corpus_pipeline.token_budget(spark, folder).collect()
    removed = {(row.source, row.stage): row.documents_removed for row in rows if row.documents_removed}
    assert removed == {
        ("books", "quality classifier"): 50, ("web", "quality classifier"): 50,
        ("web", "near-duplicates"): 1, ("copies", "near-duplicates"): 1, ("web", "benchmark decontamination"): 1,
    }
    left = sum(row.tokens_in - row.tokens_removed for row in rows if row.step == 4)
    assert left == sum(row.n_tokens for row in corpus_pipeline.run(spark, folder).collect())
