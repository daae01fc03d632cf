from datetime import datetime
from decimal import Decimal

from tests.conftest import landed_df, trip, zones_df
from tripmart.operators.landings import current_landings, first_landings
from tripmart.operators.normalize import normalize_trips
from tripmart.operators.quality import (
    RULE_NAMES,
    rejected_with_reasons,
    rejection_counts,
    rejection_reasons,
    validate_trips,
    zone_key_quality,
)

T1 = datetime(2024, 3, 1)
T2 = datetime(2024, 4, 1)


def test_current_landings_keep_latest_copy_only(spark):
    rows = [
        trip(file_landed_at=T1, tips=1.0),
        trip(file_landed_at=T1, tips=2.0),
        trip(file_landed_at=T2, tips=2.0),  # identical to an old row but in the new copy
        trip(file_landed_at=T2, tips=2.0),  # repeated within the new copy: a second real trip
        trip(source_file="trips_2024-02_000.parquet", file_landed_at=T1, month=2),
    ]
    landed = landed_df(spark, rows)
    current = current_landings(landed)
    got = sorted((r["source_file"], r["file_landed_at"], r["tips"]) for r in current.collect())
    assert got == [("trips_2024-01_000.parquet", T2, 2.0)] * 2 + [("trips_2024-02_000.parquet", T1, 4.0)]
    assert current.columns == landed.columns
    # Idempotent: applying it to its own result changes nothing.
    assert sorted(map(tuple, current_landings(current).collect())) == sorted(map(tuple, current.collect()))
    first = first_landings(landed)
    assert sorted(r["tips"] for r in first.where("month = 1").collect()) == [1.0, 2.0]


def test_rejection_counts_and_reasons(spark):
    rows = [trip(), trip(), trip(request_datetime=None), trip(trip_miles=None, hvfhs_license_num="HV0001"),
            trip(pickup_datetime=None)]
    normalized = normalize_trips(landed_df(spark, rows))
    summary = rejection_counts(normalized).first()
    assert (summary["initial_count"], summary["valid_count"], summary["rejected_count"]) == (5, 2, 3)
    assert summary["rejection_pct"] == Decimal("60.00")
    reasons = {r["rule"]: r["failed"] for r in rejection_reasons(normalized).collect()}
    assert list(reasons) == RULE_NAMES
    assert reasons["pickup_not_before_request"] == 2  # NULL request and NULL pickup both fail
    assert reasons["pickup_not_null"] == 1 and reasons["licence_known"] == 1
    assert reasons["dropoff_after_pickup"] == 1 and reasons["miles_at_least_0"] == 0
    rejected = rejected_with_reasons(normalized).collect()
    assert len(rejected) == 3
    assert sorted(tuple(r["failed_rules"]) for r in rejected) == sorted([
        ("pickup_not_before_request",),
        ("licence_known",),
        ("pickup_not_null", "dropoff_after_pickup", "pickup_not_before_request"),
    ])
    assert validate_trips(normalized).count() + len(rejected) == 5


def test_empty_input_gives_null_rate(spark):
    normalized = normalize_trips(landed_df(spark, [trip()]).limit(0))
    r = rejection_counts(normalized).first()
    assert (r["initial_count"], r["valid_count"], r["rejected_count"], r["rejection_pct"]) == (0, 0, 0, None)


def test_zone_key_quality(spark):
    zones = zones_df(spark, [(1, "A", "a", None), (1, "A", "a", None), (2, "B", "b", None),
                             (None, "C", "c", None), (None, "D", "d", None)])
    r = zone_key_quality(zones).first()
    assert (r["total_rows"], r["null_ids"], r["duplicate_ids"]) == (5, 2, 2)


def test_landing_audit(spark):
    from tripmart.operators.quality import landing_audit

    rows = [trip(file_landed_at=T1)] * 3 + [trip(file_landed_at=T2)] * 2 + \
        [trip(source_file="trips_2024-02_000.parquet", month=2, file_landed_at=T2)]
    audit = {(r["source_file"], r["landing_number"]): r for r in landing_audit(landed_df(spark, rows)).collect()}
    first, second = audit[("trips_2024-01_000.parquet", 1)], audit[("trips_2024-01_000.parquet", 2)]
    assert (first["rows"], first["is_current"], first["row_change"]) == (3, False, None)
    assert (second["rows"], second["is_current"], second["row_change"]) == (2, True, -1)
    assert audit[("trips_2024-02_000.parquet", 1)]["is_current"] is True


def test_unmatched_zone_ids(spark):
    from tripmart.operators.enrich import unmatched_zone_trips

    rows = [trip(), trip(PULocationID=0), trip(PULocationID=0, DOLocationID=999), trip(DOLocationID=56)]
    silver = validate_trips(normalize_trips(landed_df(spark, rows)))
    zones = zones_df(spark, [(1, "A", "a", None), (2, "B", "b", None), (56, "C", "c", None), (56, "D", "d", None),
                             (None, "E", "e", None)])
    got = sorted(tuple(r) for r in unmatched_zone_trips(silver, zones).collect())
    assert got == [("dropoff", 999, 1), ("pickup", 0, 2)]
