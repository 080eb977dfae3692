"""Turn raw documents into token files for training.

Five stages each take all documents that the stage before kept: bad documents
go, one document of each group of near copies stays, documents that hold
benchmark items go, the sources are interleaved to their target weights, and the
result is written as token files in that order.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontamination, mixing, quality, simhash, token_files
from rentscope.llm.tables import scratch_path, written
from rentscope.session import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labels, rejects."""
    return quality.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that each source keeps its target share."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order in which ``docs`` is stored; return where each document's ids are."""
    path = scratch_path(spark, "pipeline-tokens")
    stored_order = (token_files.part_number(F.col("_metadata.file_name")), F.col("_metadata.row_index"))
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2, order_by=stored_order)
    return token_files.read_token_index(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = written(docs, f"stage-{number}")
    return docs


def token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source and stage before the token files: what went in, and how many documents and tokens were removed.

    Tokens are counted once, on the raw documents, and travel with them. A source
    that a stage removes whole keeps its rows; documents without a source are one.
    """
    docs = read_table(spark, sf_dir, "documents").withColumn("n_tokens", token_files.token_count("text", tokenizer_path()))
    kept = [written(docs, "counted")]
    for name, stage in STAGES[:-1]:
        kept.append(written(stage(spark, kept[-1], sf_dir), "budget-stage"))

    left = reduce(DataFrame.union, (docs.select("source", "n_tokens", F.lit(step).alias("step")) for step, docs in enumerate(kept)))
    at = [F.col("step") == step for step in range(len(kept))]
    sums = left.groupBy("source").agg(
        F.array(*map(F.count_if, at)).alias("documents"), F.array(*(F.sum(F.when(here, F.col("n_tokens")).otherwise(0)) for here in at)).alias("tokens")
    )
    stages = F.array(*(
        F.struct(
            F.lit(step + 1).alias("step"), F.lit(name).alias("stage"),
            *(column for unit in ("documents", "tokens") for column in (
                F.col(unit)[step].alias(f"{unit}_in"), (F.col(unit)[step] - F.col(unit)[step + 1]).alias(f"{unit}_removed")
            )),
        )
        for step, (name, _) in enumerate(STAGES[:-1])
    ))
    return sums.select("source", F.inline(stages)).withColumn("share_removed", F.try_divide("tokens_removed", "tokens_in"))
