"""Click-log typing, quarantine, de-duplication and activity reports against their DuckDB statements."""

import pytest
from ridgeline.operators.clicklog import parse_events, quarantine
from ridgeline.plans import clicklog
from ridgeline.plans import clicklog_sql as Q
from ridgeline.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, rows_of

CASES = [
    ("parse_click_events", clicklog.parse_click_events, Q.PARSE_CLICK_EVENTS),
    ("dedup_click_events", clicklog.dedup_click_events, Q.DEDUP_CLICK_EVENTS),
    ("hourly_event_counts", clicklog.hourly_event_counts, Q.HOURLY_EVENT_COUNTS),
    ("daily_active_users_by_city", clicklog.daily_active_users_by_city, Q.DAILY_ACTIVE_USERS_BY_CITY),
    ("make_model_engagement", clicklog.make_model_engagement, Q.MAKE_MODEL_ENGAGEMENT),
    ("vin_price_variants", clicklog.vin_price_variants, Q.VIN_PRICE_VARIANTS),
    ("feature_popularity_by_body_style", clicklog.feature_popularity_by_body_style,
     Q.FEATURE_POPULARITY_BY_BODY_STYLE),
    ("click_field_profile_job", clicklog.click_field_profile_job, Q.CLICK_FIELD_PROFILE),
    ("feature_position_profile_job", clicklog.feature_position_profile_job, Q.FEATURE_POSITION_PROFILE),
    ("repricing_events", clicklog.repricing_events, Q.REPRICING_EVENTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck(data_dir, sql))


def test_accepted_plus_quarantined_equals_input(spark, odd):
    raw = read_table(spark, odd, "click_log")
    assert parse_events(raw).count() + quarantine(raw).count() == raw.count()


def test_first_broken_rule_is_reported(spark):
    # made-up log rows: one valid template and copies that each break one rule
    fields = ["user_id", "event_type", "event_timestamp", "city", "vin", "vehicle_condition", "year", "make",
              "model", "trim", "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features"]
    good = ["1", "edit contact form", "2026-03-01 10:00:00.000000", "Oakhaven", "V1", "Used", "2015", "Acme",
            "Hauler", "null", "Pickup", "Crew  Cab", "18250.0000", "64000", "t", "Tow Hitch:4 Doors:ABS:"]

    def row(**changes):
        r = dict(zip(fields, good))
        r.update(changes)
        return [r[f] for f in fields]

    rows = [
        row(),
        row(event_type="edit contact form "),
        row(event_type="edit"),
        row(event_timestamp="2026-03-01T10:00:00"),
        row(event_timestamp="2026-03-01 10:00"),
        row(vehicle_condition="Salvage", year="20l5"),
        row(year="20l5"),
        row(body_style="Crossover"),
        row(cab_style="Quad Cab"),
        row(price="N/A"),
        row(mileage="12.7k"),
        row(trim="", cab_style="null", features="", price="-1.0000", mileage="-5", free_carfax_report=""),
        row(event_type="Click Features", event_timestamp="2026-03-01 10:00:00.5"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    reasons = [r["reason"] for r in quarantine(raw).collect()]
    assert reasons == ["event_type", "event_type", "event_timestamp", "event_timestamp", "vehicle_condition",
                       "year", "body_style", "cab_style", "price", "mileage"]
    ok = parse_events(raw).orderBy("event_type", "price").collect()
    assert len(ok) == 3
    first = [r for r in ok if r["event_type"] == "EDIT" and r["price"] == 18250.0][0]
    assert first["event_type"] == "EDIT" and first["event_subtype"] == "CONTACT_FORM"
    assert first["trim"] is None and first["cab_style"] == "CREW" and first["condition"] == "USED"
    assert first["features"] == ["4 Doors", "ABS", "Tow Hitch"] and first["free_carfax_report"] is True
    odd_row = [r for r in ok if r["price"] == -1.0][0]
    assert odd_row["features"] == [] and odd_row["cab_style"] is None and odd_row["mileage"] == -5
    assert odd_row["free_carfax_report"] is False
    click = [r for r in ok if r["event_type"] == "CLICK"][0]
    assert click["event_subtype"] == "FEATURES" and click["event_time"].microsecond == 500000


def test_approx_users_within_tolerance(spark, sf):
    approx = {r["vin"]: r["approx_users"] for r in clicklog.approx_users_per_vin(spark, sf).collect()}
    exact = dict(duck(sf, Q.APPROX_USERS_PER_VIN_EXACT))
    assert set(approx) == set(exact)
    close = sum(1 for v, e in exact.items() if abs(approx[v] - e) <= max(2, 0.05 * e))
    assert close >= 0.99 * len(exact)
    assert all(approx[v] >= 1 and abs(approx[v] - e) <= 0.15 * e for v, e in exact.items())


def test_dedup_is_unchanged_by_doubling(spark, sf):
    raw = read_table(spark, sf, "click_log")
    once = parse_events(raw).distinct()
    twice = parse_events(raw.unionByName(raw)).distinct()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_reason_counts_sum_to_rejected_rows(spark, odd):
    raw = read_table(spark, odd, "click_log")
    counts = clicklog.quarantine_reason_counts(spark, odd)
    assert counts.agg({"rows": "sum"}).first()[0] == quarantine(raw).count()
    by_reason = {r[0]: r[1] for r in counts.groupBy("reason").agg({"rows": "sum"}).collect()}
    direct = {r[0]: r[1] for r in quarantine(raw).groupBy("reason").count().collect()}
    assert by_reason == direct
