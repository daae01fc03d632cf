"""Validation rules and data-quality reports.

Rules are data: a name and a boolean Column over normalised trips. A row is
valid when every rule is true; a NULL outcome counts as a failure, so a
missing request time rejects the row through the ordering rule.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions.decimals import percent_of
from tripmart.operators.normalize import normalized_columns

# Operator licences the feed may carry.
KNOWN_LICENCES = ["HV0002", "HV0003", "HV0004", "HV0005"]


def not_null(column: str) -> Column:
    """The column is present."""
    return F.col(column).isNotNull()


def in_range(column: str, low, high) -> Column:
    """low <= column <= high, both ends included."""
    return (F.col(column) >= low) & (F.col(column) <= high)


def at_least(column: str, low) -> Column:
    return F.col(column) >= low


def at_most(column: str, high) -> Column:
    return F.col(column) <= high


def ordered(earlier: str, later: str, strict: bool) -> Column:
    """``later`` comes after ``earlier`` (strictly, or at the same time too)."""
    return F.col(later) > F.col(earlier) if strict else F.col(later) >= F.col(earlier)


def member(column: str, values: list) -> Column:
    """The column holds one of ``values`` exactly."""
    return F.col(column).isin(*values)


def trip_rules() -> list[tuple[str, Column]]:
    """The eleven validation rules, in reporting order.

    The range rules test the rounded decimals, so a NULL raw value (filled
    with 0) passes and -0.004 miles passes, while NaN or overflow (NULL after
    rounding) fails.
    """
    return [
        ("pickup_not_null", not_null("pickup_datetime")),
        ("dropoff_not_null", not_null("dropoff_datetime")),
        ("pickup_zone_not_null", not_null("PULocationID")),
        ("dropoff_zone_not_null", not_null("DOLocationID")),
        ("miles_at_least_0", at_least("trip_miles", 0)),
        ("miles_at_most_500", at_most("trip_miles", 500)),
        ("fare_at_least_0", at_least("base_passenger_fare", 0)),
        ("fare_at_most_10000", at_most("base_passenger_fare", 10000)),
        ("dropoff_after_pickup", ordered("pickup_datetime", "dropoff_datetime", strict=True)),
        ("pickup_not_before_request", ordered("request_datetime", "pickup_datetime", strict=False)),
        ("licence_known", member("hvfhs_license_num", KNOWN_LICENCES)),
    ]


# Names of the rules above, in the same order.
RULE_NAMES = [
    "pickup_not_null",
    "dropoff_not_null",
    "pickup_zone_not_null",
    "dropoff_zone_not_null",
    "miles_at_least_0",
    "miles_at_most_500",
    "fare_at_least_0",
    "fare_at_most_10000",
    "dropoff_after_pickup",
    "pickup_not_before_request",
    "licence_known",
]


def passes(rule: Column) -> Column:
    """True only when the rule is true (NULL fails)."""
    return F.coalesce(rule, F.lit(False))


def all_rules_pass(rules: list[tuple[str, Column]] | None = None) -> Column:
    rules = rules if rules is not None else trip_rules()
    return reduce(lambda a, b: a & b, [passes(rule) for _, rule in rules])


def validate_trips(normalized: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Keep the rows that pass every rule; repeated rows are all kept."""
    return normalized.filter(all_rules_pass(rules))


def reject_trips(normalized: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """The rows that fail at least one rule."""
    return normalized.filter(~all_rules_pass(rules))


def failed_rule_names(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    rules = rules if rules is not None else trip_rules()
    flagged = F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in rules])
    return F.filter(flagged, lambda name: name.isNotNull())


def rejected_with_reasons(normalized: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rejected rows with a ``failed_rules`` array, for a quarantine table."""
    return reject_trips(normalized, rules).withColumn("failed_rules", failed_rule_names(rules))


def rejection_counts(normalized: DataFrame, rules: list[tuple[str, Column]] | None = None,
                     by: list[str] | None = None) -> DataFrame:
    """Initial, valid and rejected counts and the rejection percentage.

    One aggregate pass; with ``by`` one row per group. The percentage is NULL
    when there are no rows.
    """
    ok = all_rules_pass(rules)
    aggs = [
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(ok).alias("valid_count"),
    ]
    grouped = normalized.groupBy(*by).agg(*aggs) if by else normalized.agg(*aggs)
    rejected = F.col("initial_count") - F.col("valid_count")
    out = grouped.select(
        *(by or []),
        "initial_count",
        "valid_count",
        rejected.alias("rejected_count"),
        percent_of(rejected, "initial_count", DecimalType(5, 2),
                   num_type=DecimalType(20, 0), den_type=DecimalType(20, 0)).alias("rejection_pct"),
    )
    return out.orderBy(*by) if by else out


def judged_landings(landed: DataFrame, max_rejection_pct: float) -> DataFrame:
    """One row per landing of a file: its rejection figures and whether it may be published.

    A landing passes if less than ``max_rejection_pct`` percent of its rows break a
    rule. ``status`` is held_back for one that fails, published for a file's latest
    that passes and superseded for earlier ones.
    """
    landing = ["source_file", "file_landed_at"]
    counts = rejection_counts(landed.select(*landing, *normalized_columns()), by=landing)
    good = F.col("rejected_count") * 100 < F.lit(Decimal(str(max_rejection_pct))) * F.col("initial_count")
    last_good = F.max(F.when(good, F.col("file_landed_at"))).over(Window.partitionBy("source_file"))
    status = F.when(~good, "held_back").when(F.col("file_landed_at") == last_good, "published").otherwise("superseded")
    return counts.select(*landing, "initial_count", "rejected_count", "rejection_pct", status.alias("status"))


def rejection_reasons(normalized: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Failures per rule (rule, failed), one row per rule, in rule order."""
    rules = rules if rules is not None else trip_rules()
    counts = normalized.agg(*[F.count_if(~passes(rule)).alias(name) for name, rule in rules])
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("rule"), F.col(name).alias("failed"))
            for i, (name, _) in enumerate(rules)
        ])).alias("r")
    )
    return stacked.select("r.ordinal", "r.rule", "r.failed").orderBy("ordinal").drop("ordinal")


def zone_key_quality(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """Total rows, rows with a NULL key, and rows repeating a key (NULL counts as one key)."""
    per_key = zones.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_ids"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a DataFrame, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def monthly_row_counts(df: DataFrame, name: str = "trips") -> DataFrame:
    """Rows per (year, month), in calendar order."""
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias(name)).orderBy("year", "month")


def misfiled_counts(bronze: DataFrame) -> DataFrame:
    """Trips by filed month against pickup month (calendar of the wall-clock time)."""
    pickup = F.col("pickup_datetime")
    return bronze.groupBy(
        F.col("year").alias("file_year"),
        F.col("month").alias("file_month"),
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def landing_audit(landed: DataFrame) -> DataFrame:
    """One row per landing of a file: its order, rows, whether it is current, and the row change.

    source_file, file_landed_at, year, month, landing_number, rows, is_current, row_change
    (rows minus the previous landing's, NULL for a first landing). Rows are reduced to one per
    landing before the window, which then sees a handful of rows per file.
    """
    per = landed.groupBy("source_file", "file_landed_at").agg(
        F.min("year").alias("year"), F.min("month").alias("month"), F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("source_file").orderBy("file_landed_at")
    latest = F.max("file_landed_at").over(Window.partitionBy("source_file"))
    return per.select(
        "source_file", "file_landed_at", "year", "month",
        F.row_number().over(w).cast("int").alias("landing_number"),
        "rows",
        (F.col("file_landed_at") == latest).alias("is_current"),
        (F.col("rows") - F.lag("rows").over(w)).alias("row_change"),
    )
