"""Full, repeatable refresh of the rent star schema and analytical mart.

Landed rent responses -> current observations (per series coordinate, the
latest usable response that has data) -> dimensions, fact and mart -> checks
-> snapshot write. The annual policy rate comes from the landed rate
responses and reaches the annual rows by an equi-join on the year.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rentscope.operators import constraints as C
from rentscope.operators.keys import with_dense_ids
from rentscope.plans import warehouse as W
from rentscope.session import input_version, job_dir, read_table
from rentscope.sources import rates as rates_src
from rentscope.sources import rent_feed

# Data source label written on every fact row of the rent cube.
RENT_SOURCE = "RentCube_51200017"

#: Landed tables that the star is built from.
INPUTS = ["rent_responses", "geographies", "rate_responses"]

RETURNED = [
    "city_name", "province", "province_code", "year", "month", "type_name",
    "avg_rent_cad", "vacancy_rate", "data_source", "avg_policy_rate",
]


def current_observations(responses: DataFrame, geographies: DataFrame) -> DataFrame:
    """One row per data point of each target series' current response.

    Targets are the places in ``geographies`` and unit ids 1-4. The current
    response of a coordinate is its latest usable response with at least one
    data point (ties: larger request id); the choice is a partial ``max`` over
    a struct that carries the parsed points, so bodies are parsed once.
    """
    parsed = rent_feed.parse_responses(
        responses.select("request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "http_status", "body")
    )
    places = geographies.select("geo_id", *W.CITY_ATTRS, "treatment_group")
    candidates = parsed.where(
        rent_feed.producing(parsed) & F.col("unit_id").isin(list(rent_feed.UNIT_TYPES))
    ).join(places.select("geo_id"), "geo_id", "left_semi")
    current = candidates.groupBy("coordinate").agg(
        F.max(F.struct("fetched_at", "request_id", "geo_id", "unit_id", "points")).alias("c")
    )
    pts = current.select(
        F.col("c.request_id").alias("request_id"),
        F.col("c.geo_id").alias("geo_id"),
        F.col("c.unit_id").alias("unit_id"),
        F.explode("c.points").alias("p"),
    )
    ref = F.try_to_date(F.col("p.refPer"), "yyyy-MM-dd")
    obs = pts.select(
        "request_id", "geo_id", "unit_id",
        F.year(ref).alias("year"), F.lit(1).alias("month"),
        rent_feed.unit_name(F.col("unit_id")).alias("type_name"),
        F.col("p.value").alias("value"),
    )
    return obs.join(places, "geo_id")


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh's returned rows, computed without writing anything.

    One row per current observation with the place, period and unit, the rent
    as ``decimal(10,2)``, NULL vacancy, the source label and the year's
    average policy rate (NULL when the year has none). Annual rates are
    bounded by the calendar, so they are broadcast.
    """
    obs = current_observations(read_table(spark, data_dir, "rent_responses"), read_table(spark, data_dir, "geographies"))
    annual = rates_src.annual_mean(rates_src.series_observations(read_table(spark, data_dir, "rate_responses")))
    return obs.join(F.broadcast(annual), "year", "left").select(
        *W.CITY_ATTRS, "treatment_group", "year", "month", "type_name",
        F.col("value").cast(DecimalType(10, 2)).alias("avg_rent_cad"),
        F.lit(None).cast(DecimalType(5, 2)).alias("vacancy_rate"),
        F.lit(RENT_SOURCE).alias("data_source"),
        "avg_policy_rate",
    )


def build_star(spark: SparkSession, rows: DataFrame) -> dict[str, DataFrame]:
    """Dimensions, fact and mart from the refresh rows (ids assigned, nothing written)."""
    dim_city = W.city_dimension(rows)
    dim_time = W.time_dimension(rows)
    dim_type = W.property_type_dimension(spark)
    keyed = (
        rows.join(dim_city.select("city_id", "city_name", "province_code"), ["city_name", "province_code"], "left")
        .join(F.broadcast(dim_time.select("time_id", "year", "month")), ["year", "month"], "left")
        .join(F.broadcast(dim_type.select("property_type_id", "type_name")), "type_name", "left")
    )
    fact_base = keyed.select(
        "city_id", "time_id", "property_type_id", "avg_rent_cad", "vacancy_rate", "data_source",
        F.localtimestamp().alias("loaded_at"), "year", "avg_policy_rate",
    )
    numbered = with_dense_ids(fact_base, "rent_id", ["city_id", "time_id", "property_type_id"])
    fact = numbered.select(*[f.name for f in W.SCHEMAS["fact_rent"].fields])
    mart = numbered.select(
        "rent_id", "city_id", "time_id", "property_type_id",
        F.col("avg_rent_cad").cast("double").alias("avg_rent_cad"), "year", "avg_policy_rate",
    )
    return {
        "dim_city": dim_city, "dim_time": dim_time, "dim_property_type": dim_type,
        "fact_rent": fact, "analytical_dataset": mart,
    }


def star_checks(tables: dict[str, DataFrame], geographies: DataFrame) -> DataFrame:
    """All rules of the star. Places are compared before equal ones become one city."""
    places = C.check_table(geographies, "geographies", unique=W.CITY_KEY)
    return C.violations_of([places, *W.star_checks(tables)])


def refresh(spark: SparkSession, data_dir: str, location: str) -> str:
    """Rebuild and validate every star table, then replace the current snapshot.

    Raises ``ValueError`` (writing nothing) when a rule is broken, e.g. two
    places sharing a name and province code, or two observations for one
    place, unit and year. Returns the new snapshot id.
    """
    inputs = input_version(spark, data_dir, INPUTS)
    # Three tables are built from the rows, so the landed bodies are parsed once for all.
    rows = star_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    tables = W.materialize(build_star(spark, rows))
    try:
        C.assert_no_violations(star_checks(tables, read_table(spark, data_dir, "geographies")))
        return W.write_snapshot(spark, location, tables, inputs)
    finally:
        W.release({**tables, "rows": rows})


def returned_rows(spark: SparkSession, location: str, run_id: str | None = None) -> DataFrame:
    """The current snapshot's fact with its dimensions, in the refresh's output columns."""

    def read(name: str) -> DataFrame:
        return W.read_snapshot(spark, location, name, run_id)

    fact = read("fact_rent").select("city_id", "time_id", "property_type_id", "avg_rent_cad", "vacancy_rate", "data_source")
    # The mart repeats one rate per year, so its years are joined and not its rows.
    rates = read("analytical_dataset").groupBy("year").agg(F.max("avg_policy_rate").alias("avg_policy_rate"))
    return (
        fact.join(read("dim_city"), "city_id")
        .join(F.broadcast(read("dim_time")), "time_id")
        .join(F.broadcast(rates), "year")
        .join(F.broadcast(read("dim_property_type")), "property_type_id")
        .select(*RETURNED)
    )


def rent_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rent star for ``data_dir`` and return the loaded rows."""
    location = job_dir(spark, data_dir, "rent_star")
    run_id = refresh(spark, data_dir, location)
    return returned_rows(spark, location, run_id)


def mart_with_names(spark: SparkSession, location: str, run_id: str) -> DataFrame:
    """A snapshot's mart with the names and treatment flag of its dimensions."""
    cities, types = (W.read_snapshot(spark, location, name, run_id) for name in ("dim_city", "dim_property_type"))
    mart = W.read_snapshot(spark, location, "analytical_dataset", run_id)
    return mart.join(cities, "city_id").join(F.broadcast(types), "property_type_id")


def validated_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of the landed tables; the star is refreshed first unless it is up to date.

    Input that the refresh rejects is therefore rejected here too.
    """
    location = job_dir(spark, data_dir, "rent_star")
    run_id = W.snapshot_of(spark, location, input_version(spark, data_dir, INPUTS)) or refresh(spark, data_dir, location)
    return mart_with_names(spark, location, run_id)


def rent_mart_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star, then read back its mart, which is stored split by year, with names for ids."""
    location = job_dir(spark, data_dir, "rent_star")
    run_id = refresh(spark, data_dir, location)
    mart = mart_with_names(spark, location, run_id)
    rent = F.col("avg_rent_cad").cast(DecimalType(10, 2)).alias("avg_rent_cad")
    return mart.select("city_name", "province_code", "type_name", "year", rent, "avg_policy_rate")


def star_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star, then count the rows of each written table."""
    location = job_dir(spark, data_dir, "rent_star")
    run_id = refresh(spark, data_dir, location)
    counts = [
        W.read_snapshot(spark, location, name, run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ["dim_city", "dim_time", "dim_property_type", "fact_rent", "analytical_dataset"]
    ]
    return C.violations_of(counts)
