"""The vehicle catalog, its sources' agreement and deal ratings."""

from datetime import datetime

import pytest

from ridgeline.operators import catalog as C
from ridgeline.plans import catalog
from ridgeline.plans import catalog_sql as Q
from tests.helpers import assert_same_rows, duck, rows_of

CASES = {"catalog": (catalog.vehicle_catalog_job, Q.VEHICLE_CATALOG), "sources": (catalog.vehicle_source_check_job, Q.VEHICLE_SOURCE_CHECK),
         "deals": (catalog.deal_rating_job, Q.DEAL_RATING)}
SHAPE = "vin string, event_time timestamp_ntz, condition string, year int, make string, model string, price double, mileage int"


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, f"{data_root}/{folder}")), duck(f"{data_root}/{folder}", sql))


def at(hour):
    return datetime(2026, 3, 1, hour)


def test_each_attribute_has_its_own_latest_value(spark):
    # made-up observations: the last one knows only the price, and two at the same time disagree on the make
    seen = [("V", at(1), "NEW", 2020, "Acme", "Old", 5.0, 1), ("V", at(3), None, None, "Beta", None, 0.0, None), ("V", at(3), None, None, "Acne", None, 0.0, 7),
            ("V", at(4), None, None, None, None, 6.0, None), ("V", at(2), "USED", None, None, "Mid", 9.0, 3), (None, at(9), "CPO", 1, "x", "y", 1.0, 1), ("W", None, "CPO", 1, "x", "y", 1.0, 1)]
    rows = C.catalog(C.observations(spark.createDataFrame(seen * 2, SHAPE))).collect()
    assert [tuple(r) for r in rows] == [("V", "USED", 2020, "Acne", "Mid", None, None, 6.0, 7, at(1), at(4))]


def test_exact_medians_and_ties(spark):
    # made-up listings: prices 1 to 6 for one model, and one vehicle without others; A is repriced, at one time to two prices
    seen = [(f"V{i}", at(1), None, 2020, "Acme", "X", float(i), None) for i in range(1, 6)] + [("A", at(1), None, 2020, "Acme", "X", 90.0, None), ("A", at(2), None, 2020, "Acme", "X", 7.0, None),
            ("A", at(2), None, 2020, "Acme", "X", 6.0, None), ("A", at(3), None, None, "Acme", "X", 1.0, None), ("B", at(1), None, 2021, "Acme", "X", 8.0, None), ("C", at(1), None, 2021, "Acme", "X", -8.0, None)]
    found = {r["vin"]: (r["price"], r["comparables"], r["median_price"], r["price_gap"]) for r in C.deal_ratings(C.observations(spark.createDataFrame(seen, SHAPE))).collect()}
    assert len(found) == 7 and found["A"] == (6.0, 6, 3.5, 2.5 / 3.5) and found["B"] == (8.0, 1, 8.0, 0.0) and found["V1"] == (1.0, 6, 3.5, -2.5 / 3.5)
