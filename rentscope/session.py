"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table as a stream of its files; ``path`` is one file or a folder of part files."""
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if [file.rpartition("/")[2] for file in table.inputFiles()] == [name]:  # a stream watches folders, here for one file
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can reach it, so it holds checkpoints, written tables and
    streaming state. When the setting is absent on a local master (as in unit
    tests) a private folder is created and registered; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="rentscope-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short stable key for an input folder, used to keep outputs apart."""
    path = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def new_run_id() -> str:
    """Sortable id for one run of a job: UTC time in nanoseconds plus a random suffix."""
    now = time.time_ns()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-" + uuid.uuid4().hex[:8]


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of a job for one input folder, under the shared folder."""
    return f"{shared_dir(spark)}/rentscope/{dataset_key(data_dir)}/{job}"


def input_files(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """Path, size and time of every file of the landed tables; no contents are read."""
    paths = [table_path(data_dir, name) for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def input_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A key that changes when a file of the tables is added, removed or replaced."""
    files = input_files(spark, data_dir, tables)
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]


def stream_dir(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Folder in which the job's last run over ``table`` goes on.

    A stream reads each file once. New files are therefore left to the same run,
    but when a file that it has read was replaced or removed, a new run starts.
    """
    base = job_dir(spark, data_dir, job)
    files = input_files(spark, data_dir, [table])
    try:
        run = spark.read.text(f"{base}/runs").agg(F.max("value")).first()[0]
    except AnalysisException:  # no run yet
        run = None
    if run:
        known = spark.read.parquet(f"{base}/{run}/inputs")
        if known.join(files, files.columns, "left_anti").isEmpty():
            files.join(known, files.columns, "left_anti").write.mode("append").parquet(f"{base}/{run}/inputs")
            return f"{base}/{run}"
    run = new_run_id()
    files.write.parquet(f"{base}/{run}/inputs")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").text(f"{base}/runs")
    return f"{base}/{run}"
