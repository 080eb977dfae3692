"""Exact and approximate quantiles per group that scale to hot groups.

Spark's exact ``percentile`` merges every distinct value of a group into one
task, which fails when one group holds a third of a large table. Here a sketch
brackets each wanted rank, for all columns in one aggregate. A second aggregate
counts the values up to each bracket and gathers the few inside it. Brackets
that could hold too many are first narrowed by further sketches. All are plain
aggregates over the table itself, which is neither cached nor reshaped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import shared_dir

#: Values of one group that are gathered for a rank at most, give or take a sketch's error.
MOST_HELD = 10_000
#: Parts into which a sketch cuts a bracket that holds more.
PARTS = 64


def _stored(state: DataFrame) -> DataFrame:
    """The brackets, one row per group, computed once."""
    shared_dir(state.sparkSession)  # makes sure that there is a checkpoint folder
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return state.checkpoint()
    finally:
        state.unpersist()


def _inside(i: int, k: int) -> Column:
    """The value of column ``i`` if it lies between the ends of its ``k``-th bracket."""
    v = F.col(f"_v{i}")
    return F.when((v > F.col(f"_lo{i}")[k]) & (v < F.col(f"_hi{i}")[k]), v)


def _up_to(i: int, k: int) -> Column:
    return F.count_if(F.col(f"_v{i}") <= F.col(f"_lo{i}")[k])


def _narrowed(values: DataFrame, state: DataFrame, by: list[str], columns: range, probs: Sequence[float]) -> DataFrame:
    """Cut every bracket down to the parts around its rank."""
    brackets = [(i, k) for i in columns for k in range(len(probs))]
    grid = [part / PARTS for part in range(PARTS + 1)]
    sketches = _joined(values, state, by).groupBy(*by).agg(
        *(_up_to(i, k).alias(f"_under{i}_{k}") for i, k in brackets),
        *(F.count(_inside(i, k)).alias(f"_in{i}_{k}") for i, k in brackets),
        *(F.percentile_approx(_inside(i, k), grid, MOST_HELD).alias(f"_grid{i}_{k}") for i, k in brackets),
    )
    kept, state = state.columns, _joined(state, sketches, by)
    ends: dict[str, list[Column]] = {f"{end}{i}": [] for i in columns for end in ("_lo", "_hi", "_held")}
    for i, k in brackets:
        position = F.lit(float(probs[k])) * (F.col(f"_n{i}") - 1) - F.col(f"_under{i}_{k}")
        held = F.col(f"_in{i}_{k}")
        first = F.floor(F.try_divide(F.floor(position) * PARTS, held)).cast("int") - 1
        last = F.ceil(F.try_divide(F.ceil(position) * PARTS, held)).cast("int") + 1
        # F.get is NULL outside of the grid, where the end stays.
        ends[f"_lo{i}"].append(F.coalesce(F.get(f"_grid{i}_{k}", first), F.col(f"_lo{i}")[k]))
        ends[f"_hi{i}"].append(F.coalesce(F.get(f"_grid{i}_{k}", last), F.col(f"_hi{i}")[k]))
        parts = F.least(last, F.lit(PARTS)) - F.greatest(first, F.lit(0))
        ends[f"_held{i}"].append(F.coalesce(held * parts / PARTS, F.lit(0.0)))
    return state.withColumns({name: F.array(*parts) for name, parts in ends.items()}).select(*kept)


def _joined(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    return left.join(right, by) if by else left.crossJoin(right)


def exact_quantiles_of(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    extra: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Per group, a struct for each column: ``n``, ``extra`` aggregates and exact quantiles under ``names``.

    Quantile ``p`` is at 0-based position ``p * (n - 1)`` between order
    statistics (the pandas and numpy default). NULL and NaN are skipped; a
    column without values has ``n`` 0 and NULL quantiles. ``extra`` maps names
    to aggregate functions (``F.avg`` say), which are part of the first
    aggregate. Rows with a NULL in ``by`` are left out.
    """
    by, extra, at = list(by), extra or {}, range(len(columns))
    values = df.dropna(subset=by) if by else df
    numbers = (F.col(f"`{name}`").cast("double") for name in columns)
    values = values.select(*by, *(F.when(~F.isnan(v), v).alias(f"_v{i}") for i, v in enumerate(numbers)))

    # A sketch's rank may be off by n / MOST_HELD; the margin also covers the ranks on both sides of a quantile.
    margin = 4.0 / MOST_HELD
    ends = [min(max(p + side * margin, 0.0), 1.0) for side in (-1, 1) for p in probs]
    sketches = values.groupBy(*by).agg(
        *(F.count(f"_v{i}").alias(f"_n{i}") for i in at),
        *(F.percentile_approx(f"_v{i}", ends, MOST_HELD).alias(f"_sketch{i}") for i in at),
        *(fn(F.col(f"_v{i}")).alias(f"_{name}{i}") for i in at for name, fn in extra.items()),
    )

    def bracket(i: int, side: int) -> Column:
        """Ends of the brackets on one side; a group that may be gathered as a whole, and the outermost ranks, have open ones."""
        open_end = F.lit(float("-inf") if side == 0 else float("inf"))
        found = [F.col(f"_sketch{i}")[side * len(probs) + k] if 0 < ends[side * len(probs) + k] < 1 else open_end for k in range(len(probs))]
        return F.array(*(F.when(F.col(f"_n{i}") > MOST_HELD, end).otherwise(open_end) for end in found))

    state = sketches.select(
        *by, *(F.col(f"_n{i}") for i in at), *(F.col(f"_{name}{i}") for i in at for name in extra),
        *(bracket(i, 0).alias(f"_lo{i}") for i in at), *(bracket(i, 1).alias(f"_hi{i}") for i in at),
        *(F.array_repeat(F.when(F.col(f"_n{i}") > MOST_HELD, F.col(f"_n{i}") * (margin * 2.5)).otherwise(0.0), len(probs)).alias(f"_held{i}") for i in at),
    )
    state = _stored(state)
    while not state.where(F.greatest(F.lit(0.0), *(F.array_max(f"_held{i}") for i in at)) > MOST_HELD).isEmpty():
        state = _stored(_narrowed(values, state, by, at, probs))

    brackets = [(i, k) for i in at for k in range(len(probs))]
    gathered = _joined(values, state, by).groupBy(*by).agg(
        *(_up_to(i, k).alias(f"_under{i}_{k}") for i, k in brackets),
        *(F.sort_array(F.collect_list(_inside(i, k))).alias(f"_in{i}_{k}") for i, k in brackets),
    )

    def value(bracket: Column, rank: Column) -> Column:
        within = (rank - bracket["under"]).cast("int")
        found = F.when(within < F.size(bracket["held"]), F.get(bracket["held"], within)).otherwise(bracket["hi"])
        return F.when(within < 0, bracket["lo"]).otherwise(found)

    def quantiles(i: int) -> Column:
        """All quantiles of a column, as an array."""
        parts = F.array(*(
            F.struct(
                F.lit(float(p)).alias("p"), F.col(f"_under{i}_{k}").alias("under"), F.col(f"_in{i}_{k}").alias("held"),
                F.col(f"_lo{i}")[k].alias("lo"), F.col(f"_hi{i}")[k].alias("hi"),
            )
            for k, p in enumerate(probs)
        ))

        def between(bracket: Column) -> Column:
            position = bracket["p"] * (F.col(f"_n{i}") - 1)
            low, high = value(bracket, F.floor(position)), value(bracket, F.ceil(position))
            return low + (position - F.floor(position)) * (high - low)

        return F.when(F.col(f"_n{i}") > 0, F.transform(parts, between))

    found = _joined(state, gathered, by).withColumns({f"_q{i}": quantiles(i) for i in at})
    structs = (
        F.struct(
            F.col(f"_n{i}").alias("n"), *(F.col(f"_{name}{i}").alias(name) for name in extra),
            *(F.get(f"_q{i}", F.lit(k)).alias(name) for k, name in enumerate(names)),
        ).alias(column)
        for i, column in enumerate(columns)
    )
    return found.select(*by, *structs)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str] | None = None, extra: dict | None = None
) -> DataFrame:
    """The same for one column, with its results as columns; groups without values are left out."""
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    out = exact_quantiles_of(df, by, [value], probs, names, extra)
    return out.where(F.col(f"`{value}`.n") > 0).select(*by, f"`{value}`.*")


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact count and ``percentile_approx`` quantiles (mergeable sketch).

    The rank error is at most ``n / accuracy``; each result is an actual value.
    """
    v = F.col(value).cast("double")
    clean = df.select(*by, F.when(~F.isnan(v), v).alias("_v")).where(F.col("_v").isNotNull())
    agg = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", list(probs), accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
