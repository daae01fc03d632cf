"""Generic analytic steps used by the reports: growth over the previous row,
share of a grand total, top-k and a union of row counts.

Each runs after the data is aggregated to a handful of rows (months, days of
the week, boroughs), so the un-partitioned windows below see tiny inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType

from tripmart.functions.decimals import exact_ratio, percent_of


def period_growth(df: DataFrame, order: list[str], measure: str, prev_name: str, growth_name: str) -> DataFrame:
    """Previous row's ``measure`` in ``order`` and the % change from it (NULL on the first row).

    A missing period is skipped over: the previous row is compared.
    """
    w = Window.orderBy(*order)
    prev = F.lag(measure).over(w)
    return df.select(
        "*",
        prev.alias(prev_name),
        percent_of(F.col(measure) - prev, prev, DecimalType(12, 2),
                   num_type=DecimalType(20, 0), den_type=DecimalType(20, 0)).alias(growth_name),
    )


def share_of_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Each row's % of the grand total of ``measure`` (NULL when the total is 0)."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, percent_of(measure, total, DecimalType(12, 2)))


def rounded_ratio(num: str | Column, den: str | Column, out: DecimalType = DecimalType(12, 2),
                  num_type: DecimalType = DecimalType(22, 2),
                  den_type: DecimalType = DecimalType(20, 0)) -> Column:
    """``num / den`` rounded half-up to cents; NULL when ``den`` is 0."""
    return exact_ratio(num, den, 2, out, num_type=num_type, den_type=den_type)


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k without a full sort)."""
    return df.orderBy(*order).limit(k)


def is_true(df: DataFrame, name: str) -> Column:
    """A flag that may be boolean or the text 'true'/'false' of a serving copy."""
    if isinstance(df.schema[name].dataType, BooleanType):
        return F.coalesce(F.col(name), F.lit(False))
    return F.coalesce(F.col(name) == F.lit("true"), F.lit(False))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, records) for each named DataFrame, as a UNION ALL of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(name).alias("table_name"), "records") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conditional_sum(condition: Column, column: str) -> Column:
    """Sum of ``column`` over rows where ``condition`` holds; 0 when it never does."""
    return F.sum(F.when(F.coalesce(condition, F.lit(False)), F.col(column)).otherwise(F.lit(0)))


def mean_of_means(column: str, weight: str | None = None) -> Column:
    """Mean of stored averages: unweighted, or weighted by ``weight`` (e.g. trip_count).

    The unweighted mean is exact and rounded half-up to 6 places.
    """
    if weight is None:
        return F.avg(column).cast(DecimalType(14, 6))
    weighted = F.sum(F.col(column) * F.col(weight))
    counted = F.sum(F.when(F.col(column).isNotNull(), F.col(weight)))
    return F.round(F.try_divide(weighted.cast(DecimalType(30, 2)), counted.cast(DecimalType(20, 0))), 6) \
        .cast(DecimalType(14, 6))


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (which row survives is arbitrary; compare keys only)."""
    return df.dropDuplicates(keys)


def with_date_parts(df: DataFrame, date_col: str, parts: list[str]) -> DataFrame:
    """Add ``year``, ``month`` and/or ``day`` columns taken from ``date_col``."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return df.select("*", *[fns[p](date_col).alias(p) for p in parts])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int], count_name: str = "rows") -> DataFrame:
    """Row count and exact percentiles of ``value`` in each group; ``percents`` maps output name -> percent.

    A percentile is the smallest value that at least that share of the group's rows
    does not exceed. Rows are counted per value first, so a group meets one task as
    its distinct values, however many rows it has. NULL values are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    running = counts.withColumns({"_up_to": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})
    reached = lambda percent: F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value)))
    return running.groupBy(*keys).agg(F.sum("_n").alias(count_name), *[reached(p).alias(name) for name, p in percents.items()])
