"""Landed tables small enough to work out results by hand; every value is made up for the tests."""

import datetime as dt
import json

PLACES = [
    (1, "Aville", "Westvale", "WV", 1000, 45.0, -75.0, 1),
    (2, "Béton", "Northmere", "NM", 2000, 46.0, -71.0, 0),
]
RENTS = {1: {2017: 1000.0, 2019: 1100.0}, 2: {2017: 800.0, 2019: 840.0}}
RATES = {2017: ["0.50", "1.00"], 2019: ["1.75"]}
CUBE = 51200017

GEOGRAPHIES = "geo_id long, city_name string, province string, province_code string, population int, latitude double, longitude double, treatment_group int"
RESPONSES = "request_id long, product_id long, coordinate string, geo_id long, unit_id int, fetched_at timestamp_ntz, http_status int, body string"
RATE_RESPONSES = "request_id long, series_id string, request_key string, fetched_at timestamp_ntz, http_status int, body string"
SURVEY = (
    "city_name string, province string, province_code string, population int, latitude double, longitude double, "
    "year int, month int, property_type string, avg_rent_cad double, vacancy_rate double, data_source string"
)
EXPOSURES = (
    "exposure_id long, experiment_id string, user_id long, arm string, segment string, converted int, "
    "time_on_page double, logged_at timestamp_ntz, received_at timestamp_ntz"
)


def response(request: int, geo: int, rents: dict[int, float], day: int = 1) -> tuple:
    points = [{"refPer": f"{year}-01-01", "value": rent, "symbolCode": 0} for year, rent in rents.items()]
    body = json.dumps([{"status": "SUCCESS", "object": {"vectorDataPoint": points}}])
    return (request, CUBE, f"{geo}.3.3.0.0.0.0.0.0.0", geo, 3, dt.datetime(2025, 2, day), 200, body)


def survey_row(place: int, year: int, month: int, unit: str, rent: float | None, vacancy: float | None, **changes) -> tuple:
    _, city, province, code, population, lat, lon, _ = PLACES[place - 1]
    row = {"city": city, "province": province, "code": code, "population": population} | changes
    return (row["city"], row["province"], row["code"], row["population"], lat, lon, year, month, unit, rent, vacancy, "survey")


SURVEY_ROWS = [
    survey_row(1, 2024, 1, "2-Bedroom", 1000.0, 2.0),
    survey_row(1, 2024, 1, "2-Bedroom", 1000.0, 2.0),  # sent twice
    survey_row(1, 2024, 2, "2-Bedroom", 1200.0, None),
    survey_row(2, 2024, 1, "2-Bedroom", 700.0, 4.0),
    survey_row(1, 2019, 5, "2-Bedroom", 900.0, 3.0),
    survey_row(2, 2024, 13, "2-Bedroom", 700.0, 4.0),  # no such month
    survey_row(2, 2019, 3, "Bachelor", float("nan"), 1.0),
    survey_row(2, 2019, 4, "Bachelor", 500.0, 1.0, city="BETON ", code="NOR"),
]


def exposure(number: int, user: int, arm: str | None, converted: int | None, seconds: float | None) -> tuple:
    at = dt.datetime(2024, 9, 1, 10, 30)
    return (number, "exp", user, arm, "web", converted, seconds, at, at)


EXPOSURE_ROWS = [
    exposure(1, 1, "A", 0, 10.0), exposure(1, 1, "A", 0, 10.0),  # sent twice
    exposure(2, 2, "A", 1, 40.0), exposure(3, 3, "B", 1, 20.0), exposure(4, 3, "B", None, None), exposure(5, 4, None, 1, 30.0),
]


def write(spark, folder: str, places=PLACES, responses=None, survey=SURVEY_ROWS) -> str:
    """Write all tables to ``folder`` and return it."""
    if responses is None:
        responses = [response(geo, geo, rents) for geo, rents in RENTS.items()]
    rates = [
        (year, "V80001", f"V80001/{year}", dt.datetime(2025, 1, 1), 200,
         json.dumps({"observations": [{"d": f"{year}-03-0{day}", "V80001": {"v": rate}} for day, rate in enumerate(values, 1)]}))
        for year, values in RATES.items()
    ]
    tables = {
        "geographies": (places, GEOGRAPHIES),
        "rent_responses": (responses, RESPONSES),
        "rate_responses": (rates, RATE_RESPONSES),
        "rent_survey": (survey, SURVEY),
        "ab_exposures": (EXPOSURE_ROWS, EXPOSURES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
