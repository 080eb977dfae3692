"""Stored tables with a declared schema.

Parquet takes whatever a job hands it. Here every table is written and read
under the schema that its job declares: columns and types are the declared
ones on disk, a value that does not fit fails the write, and a table without
rows reads back as such, also when it is partitioned and so has no files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def conformed(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """``df`` with exactly the declared columns, in order and type.

    Reading a row fails if a value cannot be cast to its type or a required
    column is NULL, whatever the session does about bad casts.
    """
    return df.select(*(_conformed_column(df.schema[field.name], field, table).alias(field.name) for field in schema.fields))


def _conformed_column(given: StructField, declared: StructField, table: str) -> Column:
    value = F.col(f"`{given.name}`")
    if given.dataType != declared.dataType:
        cast = value.try_cast(declared.dataType)
        message = F.concat(F.lit(f"{table}.{declared.name} cannot hold "), value.cast("string"))
        value = F.when(value.isNotNull() & cast.isNull(), F.raise_error(message).cast(declared.dataType)).otherwise(cast)
    if given.nullable and not declared.nullable:
        value = F.coalesce(value, F.raise_error(F.lit(f"{table}.{declared.name} is NULL")).cast(declared.dataType))
    return value


def write_stored(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a table in its declared form."""
    table = path.rstrip("/").rsplit("/", 1)[-1]
    conformed(df, schema, table).write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in its declared form; one that was never written has no rows."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
