"""Lead attribution, retention and cross-shopping."""

from datetime import date, datetime

import pytest

from ridgeline.operators import journeys as J
from ridgeline.plans import journeys
from ridgeline.plans import journeys_sql as Q
from tests.helpers import assert_same_rows, duck, rows_of

CASES = {"leads": (journeys.lead_attribution_job, Q.LEAD_ATTRIBUTION), "retention": (journeys.user_retention_job, Q.USER_RETENTION),
         "models": (journeys.model_cross_shopping_job, Q.MODEL_CROSS_SHOPPING)}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, f"{data_root}/{folder}")), duck(f"{data_root}/{folder}", sql))


def test_touches_before_the_first_form(spark):
    # made-up events: two touches at one time, one at the time of the form, one after it; u2 sends a form at once, u3 none
    form = ("SUBMIT", "CONTACT_FORM")
    rows = [("u1", 5, *form), ("u1", 2, "VISIT", "BADGES"), ("u1", 2, "CLICK", "BADGES"), ("u1", 3, "CLICK", "BADGES"), ("u1", 5, "CHANGE", "CONTACT_FORM"),
            ("u1", 5, "SHOW", "FEATURES"), ("u1", 9, "EDIT", "CONTACT_FORM"), ("u2", 1, "EDIT", "CONTACT_FORM"), ("u2", 2, "VISIT", "BADGES"), ("u3", 1, "SHOW", "CONTACT_FORM")]
    table = spark.createDataFrame([(u, datetime(2026, 3, 1, h), t, s) for u, h, t, s in rows], "user_id string, event_time timestamp_ntz, event_type string, event_subtype string")
    found = {tuple(r) for r in J.lead_attribution(table).collect()}
    assert found == {("CLICK", "BADGES", 1, 1, 1), ("VISIT", "BADGES", 0, 0, 1), (None, None, 1, 1, 1)}
    assert J.lead_attribution(table.filter("user_id = 'u3'")).count() == 0


def test_weeks_start_on_monday(spark):
    # made-up visits: Sunday 1 March and Monday 2 March 2026 are in different weeks
    rows = [("u1", datetime(2026, 3, 1, 23)), ("u1", datetime(2026, 3, 2, 1)), ("u2", datetime(2026, 2, 23)), ("u2", datetime(2026, 3, 18)), ("u3", datetime(2026, 3, 8))]
    found = {tuple(r) for r in J.retention(spark.createDataFrame(rows, "user_id string, event_time timestamp_ntz")).collect()}
    assert found == {(date(2026, 2, 23), 0, 2, 2, 1.0), (date(2026, 2, 23), 1, 2, 1, 0.5), (date(2026, 2, 23), 3, 2, 1, 0.5), (date(2026, 3, 2), 0, 1, 1, 1.0)}
