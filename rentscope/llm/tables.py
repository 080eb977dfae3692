"""Helpers that the corpus operators share: written intermediates and small text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.session import shared_dir


def scratch_path(spark, name: str) -> str:
    """A new folder under the shared folder, deleted when the Spark application ends."""
    path = f"{shared_dir(spark)}/rentscope-scratch/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared folder and read back.

    This cuts the lineage, so work is not repeated when several later steps
    read it, nothing depends on one executor's disk, and Spark knows the size
    when it chooses how to join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that keep the Python objects of few texts alive at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
