"""What the policy's effect is measured against: nearby, similar and combined control places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators.nearest import with_nearest_km
from rentscope.operators.simplex import mix_weights
from rentscope.plans.did import OUTCOME, POLICY_YEAR, TREND_TYPE, panel_rows, rent_period_change
from rentscope.session import read_table

BAND_KM = 100
FIRST_YEAR, LAST_YEAR = 2009, 2025
BEFORE = range(FIRST_YEAR, POLICY_YEAR)
CITY = ["city_name", "province_code"]
MATCHES, MIN_COMMON_YEARS = 4, 8
#: Cities of each side that one task compares at a time.
BLOCK_CITIES = 500


def spillover(changes: DataFrame, geographies: DataFrame) -> DataFrame:
    """Control cities' rent change by distance to the nearest treated place, in bands.

    ``changes`` has one row per city with ``treatment_group`` and ``change_pct``.
    """
    controls = changes.where((F.col("treatment_group") == 0) & F.col("change_pct").isNotNull()).select(*CITY, "change_pct")
    placed = controls.join(geographies.select(*CITY, "latitude", "longitude"), CITY)
    near = with_nearest_km(placed, geographies.where(F.col("treatment_group") == 1))
    band = (BAND_KM * F.floor(F.col("nearest_km") / BAND_KM)).cast("int")
    n = F.count(F.lit(1))
    return near.groupBy(band.alias("band_km")).agg(
        n.alias("control_cities"), F.avg("change_pct").alias("mean_change_pct"), (F.stddev_samp("change_pct") / F.sqrt(n)).alias("std_error")
    )


def policy_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether rents also moved in control cities close to a treated one."""
    return spillover(rent_period_change(spark, data_dir), read_table(spark, data_dir, "geographies"))


def _nearest_in_block(cities: pd.DataFrame) -> pd.DataFrame:
    """The best matches of a block of treated cities among a block of control cities."""
    treated, controls = cities[cities["treatment_group"] == 1], cities[cities["treatment_group"] == 0]
    controls = controls.sort_values(CITY, ignore_index=True)  # of equal distances, the first one is taken
    other = np.array(controls["rents"].tolist(), float).reshape(len(controls), len(BEFORE))
    found = []
    for city, province, rents in zip(treated["city_name"], treated["province_code"], treated["rents"]):
        gap = np.array(rents, float) - other
        both = ~np.isnan(gap)
        years = both.sum(axis=1)
        some = np.flatnonzero(years >= MIN_COMMON_YEARS)
        distance = np.round(np.nanstd(gap[some], axis=1), 9) if len(some) else np.empty(0)
        for i in np.argsort(distance, kind="stable")[:MATCHES]:
            match = controls.iloc[some[i]]
            found.append((city, province, match["city_name"], match["province_code"], distance[i], years[some[i]]))
    return pd.DataFrame(found, columns=[*CITY, "control_city", "control_province_code", "distance", "common_years"])


def matched_controls(panel: DataFrame, block_cities: int = BLOCK_CITIES) -> DataFrame:
    """For each treated city, the control cities whose rents kept the steadiest ratio to its own.

    Every city becomes one row of log rents. Blocks of treated cities meet blocks
    of control cities, and only each block's best matches go on, so no table of
    all pairs arises.
    """
    rows = panel.where((F.col("unit_type") == TREND_TYPE) & F.col("year").between(BEFORE[0], BEFORE[-1]) & (F.col(OUTCOME) > 0))
    rents = F.array(*(F.avg(F.when(F.col("year") == year, F.ln(F.col(OUTCOME).cast("double")))) for year in BEFORE))
    cities = rows.where(F.col("treatment_group").isin(0, 1)).groupBy(*CITY, "treatment_group").agg(rents.alias("rents"))
    counts = dict(cities.groupBy("treatment_group").count().collect())
    controls, treated = (F.lit(max(-(-counts.get(group, 0) // block_cities), 1)).cast("bigint") for group in (0, 1))

    is_treated = F.col("treatment_group") == 1
    dealt = cities.select(  # each city goes to a block of its own group and meets every block of the other
        "*", F.pmod(F.xxhash64(*CITY), F.when(is_treated, treated).otherwise(controls)).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.when(is_treated, controls).otherwise(treated) - 1)).alias("other"),
    )
    pair = [F.when(is_treated, F.col(a)).otherwise(F.col(b)).alias(name) for name, a, b in (("treated_block", "own", "other"), ("control_block", "other", "own"))]
    schema = "city_name string, province_code string, control_city string, control_province_code string, distance double, common_years bigint"
    best = dealt.select(*cities.columns, *pair).groupBy("treated_block", "control_block").applyInPandas(_nearest_in_block, schema)
    in_order = Window.partitionBy(*CITY).orderBy("distance", "control_city", "control_province_code")
    ranked = best.withColumn("match_rank", F.row_number().over(in_order)).where(F.col("match_rank") <= MATCHES)
    return ranked.select(*CITY, "match_rank", "control_city", "control_province_code", "distance", "common_years")


def matched_control_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treated city's four control cities with the most nearly parallel rents before the policy."""
    return matched_controls(panel_rows(spark, data_dir))


def _mixed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each treated series the index of the best mix of its donors."""
    before = len(BEFORE)
    for batch in batches:
        mixed = []
        for rents, donors in zip(batch["rents"], batch["donors"]):
            own = np.array(rents, float)
            level = own[:before].mean()
            if donors is None or np.isnan(level):
                mixed.append(None)
                continue
            series = np.array([np.array(donor, float) for donor in donors])
            series /= series[:, :before].mean(axis=1, keepdims=True)
            mixed.append(level * (mix_weights(series[:, :before].T, own[:before] / level) @ series))
        yield batch[["province_code", "unit_type", "rents"]].assign(mixed=mixed)


def counterfactual(panel: DataFrame) -> DataFrame:
    """Rents of each treated province and unit type beside those of a mix of control provinces.

    The mix follows the province's rents before the policy as closely as it can;
    later rents have no part in it. Provinces are few, so the donors of a unit
    type fit in one row.
    """
    rows = panel.where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & (F.col(OUTCOME) > 0) & F.col("treatment_group").isNotNull())
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    rents = F.array(*(F.avg(F.when(F.col("year") == year, F.col(OUTCOME).cast("double"))) for year in years))
    series = rows.groupBy("province_code", "unit_type", "treatment_group").agg(rents.alias("rents"))
    whole = (F.col("treatment_group") == 0) & ~F.exists("rents", lambda rent: rent.isNull())
    donors = series.where(whole).groupBy("unit_type").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("province_code", "rents"))), lambda donor: donor["rents"]
    ).alias("donors"))
    treated = series.where(F.col("treatment_group") == 1).join(donors, "unit_type", "left").select("province_code", "unit_type", "rents", "donors")
    mixed = treated.mapInPandas(_mixed, "province_code string, unit_type string, rents array<double>, mixed array<double>")
    return mixed.select("province_code", "unit_type", "mixed", F.posexplode("rents").alias("at", "actual_rent")).where(
        F.col("actual_rent").isNotNull() & ~F.isnan("actual_rent")
    ).select(
        "province_code", "unit_type", (F.col("at") + FIRST_YEAR).cast("int").alias("year"), "actual_rent",
        F.get("mixed", F.col("at")).alias("counterfactual_rent"),
    )


def policy_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rents that treated provinces would have had without the policy."""
    return counterfactual(panel_rows(spark, data_dir))
