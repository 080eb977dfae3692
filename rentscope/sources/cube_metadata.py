"""Landed cube-description responses -> dimension summaries and member lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rentscope.sources.rent_feed import array_body

MEMBER = StructType([StructField("memberId", LongType()), StructField("memberNameEn", StringType())])
DIMENSION = StructType(
    [
        StructField("dimensionPositionId", IntegerType()),
        StructField("dimensionNameEn", StringType()),
        StructField("member", ArrayType(MEMBER)),
    ]
)
METADATA_BODY = ArrayType(
    StructType(
        [
            StructField("status", StringType()),
            StructField(
                "object",
                StructType(
                    [
                        StructField("productId", StringType()),
                        StructField("cubeTitleEn", StringType()),
                        StructField("cubeTitleFr", StringType()),
                        StructField("cubeStartDate", StringType()),
                        StructField("cubeEndDate", StringType()),
                        StructField("frequencyCode", IntegerType()),
                        StructField("dimension", ArrayType(DIMENSION)),
                    ]
                ),
            ),
        ]
    )
)

def _na() -> F.Column:
    return F.lit("N/A")


def usable_cubes(metadata: DataFrame) -> DataFrame:
    """Usable descriptions: HTTP 200 and first element status ``SUCCESS``; adds ``obj``."""
    first = F.get(F.from_json(array_body(F.col("body")), METADATA_BODY), 0)
    return (
        metadata.select("request_id", "product_id", "http_status", first.alias("e"))
        .where((F.col("http_status") == 200) & (F.col("e.status") == F.lit("SUCCESS")))
        .select("request_id", "product_id", F.col("e.object").alias("obj"))
    )


def cube_summary(metadata: DataFrame) -> DataFrame:
    """One row per dimension of each usable description, with the cube's header."""
    cubes = usable_cubes(metadata)
    dims = cubes.select(
        "request_id",
        "product_id",
        F.coalesce(F.col("obj.cubeTitleEn"), _na()).alias("cube_title_en"),
        F.coalesce(F.col("obj.cubeTitleFr"), _na()).alias("cube_title_fr"),
        F.coalesce(F.col("obj.cubeStartDate"), _na()).alias("cube_start_date"),
        F.coalesce(F.col("obj.cubeEndDate"), _na()).alias("cube_end_date"),
        F.col("obj.frequencyCode").alias("frequency_code"),
        F.size(F.col("obj.dimension")).alias("dimension_count"),
        F.posexplode(F.col("obj.dimension")).alias("pos", "d"),
    )
    return dims.select(
        "request_id", "product_id", "cube_title_en", "cube_title_fr", "cube_start_date", "cube_end_date",
        "frequency_code", "dimension_count",
        (F.col("pos") + 1).alias("dimension_position"),
        F.coalesce(F.col("d.dimensionNameEn"), _na()).alias("dimension_name"),
        F.coalesce(F.size(F.col("d.member")), F.lit(0)).alias("member_count"),
    ).withColumn("member_count", F.when(F.col("member_count") < 0, 0).otherwise(F.col("member_count")))


def cube_members(metadata: DataFrame) -> DataFrame:
    """One row per member of every dimension of each usable description."""
    dims = usable_cubes(metadata).select(
        "request_id", "product_id", F.posexplode(F.col("obj.dimension")).alias("dpos", "d")
    )
    mem = dims.select(
        "request_id",
        "product_id",
        (F.col("dpos") + 1).alias("dimension_position"),
        F.coalesce(F.col("d.dimensionNameEn"), _na()).alias("dimension_name"),
        F.posexplode(F.col("d.member")).alias("mpos", "m"),
    )
    return mem.select(
        "request_id", "product_id", "dimension_position", "dimension_name",
        (F.col("mpos") + 1).alias("member_position"),
        F.col("m.memberId").alias("member_id"),
        F.col("m.memberNameEn").alias("member_name"),
    )


def search_members(members: DataFrame, terms: Sequence[str], k: int = 5) -> DataFrame:
    """First ``k`` members per term whose lower-cased name contains the lower-cased term.

    The term list is a parameter, so it is attached to each member as a literal
    array rather than joined. The top-k per term is a ``row_number`` filter,
    which Spark plans as a partial window-group limit before the shuffle, so a
    term matching most members still ships only ``k`` rows per task.
    """
    from pyspark.sql import Window

    uniq = list(dict.fromkeys(terms))
    matched = members.select("*", F.explode(F.array(*[F.lit(t) for t in uniq])).alias("term")).where(
        F.col("member_name").isNotNull() & F.contains(F.lower("member_name"), F.lower("term"))
    )
    w = Window.partitionBy("term").orderBy("request_id", "dimension_position", "member_position")
    return matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "term", "rank", "request_id", "dimension_position", "member_position", "member_id", "member_name"
    )
