"""CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with one header row per part file and no index column.

    The folder is created if absent and earlier output is replaced. NULL is
    written as an empty field and an empty string as "". Blanks at either end
    stay, and quotes are doubled, as desktop tools expect.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` with a declared schema."""
    # An unquoted empty field reads as the NULL mark, a quoted one as an empty string.
    return spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0", emptyValue="").schema(schema).csv(path)
