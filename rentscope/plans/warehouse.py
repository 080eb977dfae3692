"""Star-schema building blocks shared by the rent refresh and the survey load.

Tables: ``dim_city``, ``dim_time``, ``dim_property_type``, ``fact_rent`` and
the ``analytical_dataset`` mart. Surrogate keys are dense from 1 and depend on
the natural keys only, so a rerun on the same input gives the same ids.

Writes go to a new snapshot folder. Its id is added to the list of finished
snapshots only after every table is written, and nothing is deleted, so a run
that fails or stops at any point leaves the previous tables current.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rentscope.operators import constraints as C
from rentscope.operators.keys import with_dense_ids
from rentscope.session import new_run_id
from rentscope.storage import conformed, read_stored, write_stored

# Unit types of the warehouse, with their descriptions, in id order.
PROPERTY_TYPES = [
    ("Bachelor", "One room to live and sleep in"),
    ("1-Bedroom", "Suits one person or a couple"),
    ("2-Bedroom", "The type that rent trends are reported for"),
    ("3-Bedroom", "Family-sized, three bedrooms or more"),
]

CITY_ATTRS = ["city_name", "province", "province_code", "population", "latitude", "longitude"]

SCHEMAS = {
    "dim_city": StructType(
        [
            StructField("city_id", LongType(), False),
            StructField("city_name", StringType(), False),
            StructField("province", StringType(), False),
            StructField("province_code", StringType(), False),
            StructField("population", IntegerType()),
            StructField("latitude", DecimalType(9, 6)),
            StructField("longitude", DecimalType(9, 6)),
            StructField("treatment_group", IntegerType()),
        ]
    ),
    "dim_time": StructType(
        [
            StructField("time_id", LongType(), False),
            StructField("year", IntegerType(), False),
            StructField("month", IntegerType(), False),
            StructField("quarter", IntegerType(), False),
            StructField("year_month_label", StringType(), False),
        ]
    ),
    "dim_property_type": StructType(
        [
            StructField("property_type_id", LongType(), False),
            StructField("type_name", StringType(), False),
            StructField("description", StringType()),
        ]
    ),
    "fact_rent": StructType(
        [
            StructField("rent_id", LongType(), False),
            StructField("city_id", LongType(), False),
            StructField("time_id", LongType(), False),
            StructField("property_type_id", LongType(), False),
            StructField("avg_rent_cad", DecimalType(10, 2)),
            StructField("vacancy_rate", DecimalType(5, 2)),
            StructField("data_source", StringType(), False),
            StructField("loaded_at", TimestampNTZType()),
        ]
    ),
    "analytical_dataset": StructType(
        [
            StructField("rent_id", LongType()),
            StructField("city_id", LongType()),
            StructField("time_id", LongType()),
            StructField("property_type_id", LongType()),
            StructField("avg_rent_cad", DoubleType()),
            StructField("year", IntegerType()),
            StructField("avg_policy_rate", DoubleType()),
        ]
    ),
    "quarantine": StructType(
        [
            StructField("city_name", StringType()),
            StructField("province", StringType()),
            StructField("province_code", StringType()),
            StructField("population", IntegerType()),
            StructField("latitude", DoubleType()),
            StructField("longitude", DoubleType()),
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("property_type", StringType()),
            StructField("avg_rent_cad", DoubleType()),
            StructField("vacancy_rate", DoubleType()),
            StructField("data_source", StringType()),
            StructField("reject_reason", StringType(), False),
        ]
    ),
}


#: Columns by which tables are split when written, so that reports on some years read only those.
PARTITIONS = {"analytical_dataset": ["year"]}


def quarter_of(month: Column) -> Column:
    """``floor((month - 1) / 3) + 1``; a bad month gives a bad quarter for validation to catch."""
    return (F.floor((month - 1) / 3) + 1).cast("int")


def month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with the month zero-padded to at least two digits."""
    return F.format_string("%d-%02d", year, month)


def property_type_dimension(spark: SparkSession) -> DataFrame:
    """The four unit types with descriptions, whatever the data holds."""
    rows = [(i + 1, name, desc) for i, (name, desc) in enumerate(PROPERTY_TYPES)]
    return spark.createDataFrame(rows, SCHEMAS["dim_property_type"])


def city_dimension(places: DataFrame) -> DataFrame:
    """Distinct place attribute sets (plus treatment flag), numbered."""
    cols = [*CITY_ATTRS, "treatment_group"]
    distinct = places.select(*cols).distinct()
    ids = with_dense_ids(distinct, "city_id", cols)
    return ids.select("city_id", *cols)


def time_dimension(periods: DataFrame) -> DataFrame:
    """Distinct observed (year, month), numbered in ascending order; gaps are not filled.

    The calendar bounds this table, so one ordered window numbers it.
    """
    distinct = periods.select("year", "month").distinct()
    ids = distinct.withColumn("time_id", F.row_number().over(Window.orderBy("year", "month")).cast("bigint"))
    return ids.select(
        "time_id", "year", "month", quarter_of(F.col("month")).alias("quarter"),
        month_label(F.col("year"), F.col("month")).alias("year_month_label"),
    )


# Conditions under which a row breaks a rule of its table, and the keys that must be unique.
CITY_RULES = {
    "not_null": "city_id IS NULL OR city_name IS NULL OR province IS NULL OR province_code IS NULL",
    "length": "length(city_name) > 100 OR length(province) > 50 OR length(province_code) > 2",
}
TIME_RULES = {"month_range": "month NOT BETWEEN 1 AND 12", "quarter_range": "quarter NOT BETWEEN 1 AND 4"}
TIME_STORED_RULES = {
    "not_null": "time_id IS NULL OR year IS NULL OR month IS NULL OR quarter IS NULL OR year_month_label IS NULL",
    "length": "length(year_month_label) > 7",
}
FACT_RULES = {
    "not_null": "city_id IS NULL OR time_id IS NULL OR property_type_id IS NULL OR data_source IS NULL",
    "vacancy_range": "abs(vacancy_rate) >= 1000",
}
CITY_KEY, TIME_KEY, FACT_KEY = ["city_name", "province_code"], ["year", "month"], ["city_id", "time_id", "property_type_id"]


def fact_references(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimension keys that each id of the fact must be among."""
    return {
        "city_id": tables["dim_city"].select("city_id"),
        "time_id": tables["dim_time"].select("time_id"),
        "property_type_id": tables["dim_property_type"].select("property_type_id"),
    }


def star_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """All rules of the dimensions and the fact, each table in one pass."""
    return [
        C.check_table(tables["dim_city"], "dim_city", CITY_RULES, CITY_KEY),
        C.check_table(tables["dim_time"], "dim_time", TIME_RULES | TIME_STORED_RULES, TIME_KEY),
        C.check_table(tables["dim_property_type"], "dim_property_type", unique=["type_name"]),
        C.check_table(
            tables["fact_rent"], "fact_rent", FACT_RULES | {"length": "length(data_source) > 100"}, FACT_KEY, fact_references(tables)
        ),
    ]


def materialize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring each built table into its declared form and cache it; the checks fill the caches that the write reads."""
    return {name: conformed(df, SCHEMAS[name], name).persist(StorageLevel.MEMORY_AND_DISK) for name, df in tables.items()}


def release(tables: dict[str, DataFrame]) -> None:
    for df in tables.values():
        df.unpersist()


def write_snapshot(spark: SparkSession, location: str, tables: dict[str, DataFrame], inputs: str = "") -> str:
    """Write every table under a new snapshot, then make it current; returns its id.

    ``inputs`` names the version of the input that the tables were built from.
    """
    run_id = new_run_id()
    base = f"{location}/snapshots/{run_id}"
    for name, df in tables.items():
        write_stored(df, f"{base}/{name}", SCHEMAS[name], PARTITIONS.get(name, []))
    spark.createDataFrame([(f"{run_id} {inputs}",)], "run string").coalesce(1).write.mode("append").text(f"{location}/finished")
    return run_id


def current_snapshot(spark: SparkSession, location: str) -> str:
    """The newest finished snapshot; ids sort by the time they were made."""
    return spark.read.text(f"{location}/finished").agg(F.max("value")).first()[0].split()[0]


def snapshot_of(spark: SparkSession, location: str, inputs: str) -> str | None:
    """The current snapshot if it was built from this version of the input."""
    try:
        newest = spark.read.text(f"{location}/finished").agg(F.max("value")).first()[0].split()
    except AnalysisException:  # nothing written yet
        return None
    return newest[0] if newest[1:] == [inputs] else None


def read_snapshot(spark: SparkSession, location: str, name: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or current_snapshot(spark, location)
    return read_stored(spark, f"{location}/snapshots/{run_id}/{name}", SCHEMAS[name])
