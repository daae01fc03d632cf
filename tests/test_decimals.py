import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import DecimalType

from tripmart.functions.decimals import exact_mean, exact_ratio, mean6_then_cents, percent_of


def half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_ratios_and_means_round_half_up_exactly(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(400):
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        den = rng.choice([rng.randint(1, 50), rng.randint(1, 10**7)])
        cases.append((num, den))
    # Boundary cases: exact half cents and the mart example 0.00499975.
    cases += [(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("2.01"), 2), (Decimal("1999.95"), 400000)]
    df = spark.createDataFrame(cases, "num decimal(12,2), den long")
    out = df.select(
        "num", "den",
        exact_ratio("num", "den", 2, DecimalType(12, 2), num_type=DecimalType(22, 2),
                    den_type=DecimalType(20, 0)).alias("ratio"),
        percent_of("num", "den", num_type=DecimalType(22, 2), den_type=DecimalType(20, 0)).alias("pct"),
        exact_mean("num", "den", 2, DecimalType(16, 2)).alias("mean2"),
        mean6_then_cents("num", "den").alias("mean62"),
    ).collect()
    for r in out:
        exact = r["num"] / Decimal(r["den"])
        assert r["ratio"] == half_up(exact, 2), r
        assert r["pct"] == half_up(r["num"] * 100 / Decimal(r["den"]), 2), r
        assert r["mean2"] == half_up(exact, 2), r
        if abs(exact) < Decimal("1e8"):
            assert r["mean62"] == half_up(half_up(exact, 6), 2), r


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 0)], "num decimal(12,2), den long")
    r = df.select(exact_ratio("num", "den", 2, DecimalType(12, 2)).alias("r"),
                  percent_of("num", "den").alias("p"),
                  exact_mean("num", "den", 6, DecimalType(14, 6)).alias("m")).first()
    assert (r["r"], r["p"], r["m"]) == (None, None, None)


def test_double_rounding_of_mart_averages(spark):
    # An exact mean of 0.00499975 rounds to 0.005000 at 6 places, then to 0.01.
    df = spark.createDataFrame([(Decimal("199.99"), 40000)], "s decimal(20,2), n long")
    assert df.select(mean6_then_cents("s", "n")).first()[0] == Decimal("0.01")
