"""Recommended vehicles: equal to a search over all vehicles, and close to known tastes on vehicles held out."""

import random
from collections import Counter

import pytest

from ridgeline.operators import recommendations
from ridgeline.operators.recommendations import recommend
from ridgeline.plans import journeys
from ridgeline.plans import journeys_sql as Q
from tests.helpers import assert_same_rows, duck, rows_of

SCHEMA = "user_id string, vin string, make string, model string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    found = rows_of(journeys.vehicle_recommendation_job(spark, data))
    assert found
    assert_same_rows(found, duck(data, Q.VEHICLE_RECOMMENDATION))


def test_vehicles_far_down_a_model_and_views_read_once(spark, sf, monkeypatch):
    monkeypatch.setattr(recommendations, "FIRST_VEHICLES", 3)
    found = journeys.vehicle_recommendation_job(spark, sf)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows_of(found), duck(sf, Q.VEHICLE_RECOMMENDATION))


def test_unseen_vehicles_of_models_that_others_like(spark):
    # made-up views: users of Ant also like Bee; one user saw every vehicle, one saw none
    rows = [("u1", "a1", "X", "Ant"), ("u1", "b1", "X", "Bee"), ("u2", "a1", "X", "Ant"), ("u3", "c1", "X", "Cow"), ("u3", "c2", "X", "Cow"),
            ("u4", "c1", "X", "Cow"), ("u4", "d1", None, "Dog"), ("u6", None, "X", "Ant")]
    rows += [("u5", v, "X", m) for v, m in (("a1", "Ant"), ("b1", "Bee"), ("c1", "Cow"), ("c2", "Cow"))]
    events = spark.createDataFrame(rows + rows[:3], SCHEMA)
    best = {r["user_id"]: r["vin"] for r in recommend(events, most=1).collect()}
    assert best == {"u1": "c1", "u2": "b1", "u3": "a1", "u4": "c2"}
    assert recommend(events.limit(0)).count() == 0


def test_held_out_vehicles_are_found_nearly_as_often_as_with_known_tastes(spark):
    # made-up views: every user likes two of twelve models, and vehicles differ in how often they are seen
    draw = random.Random(5)
    known, hidden = {}, {}
    for user in range(600):
        liked, seen = user % 6 * 2, []
        for _ in range(8):
            model = liked + draw.randrange(2) if draw.random() < 0.8 else draw.randrange(12)
            seen.append((model, int(30 * draw.random() ** 2)))
        hidden[user] = seen[-1]
        known[user] = set(seen[:-1])
    new = {u: v for u, v in hidden.items() if v not in known[u]}
    rows = [(str(u), f"{m}-{v}", "X", str(m)) for u, seen in known.items() for m, v in seen]
    found = {(r["user_id"], r["vin"]) for r in recommend(spark.createDataFrame(rows, SCHEMA)).collect()}
    hits = sum((str(u), f"{m}-{v}") in found for u, (m, v) in new.items())

    views = Counter(v for seen in known.values() for v in seen)

    def hits_among(liked):
        """Hits of the ten most viewed unseen vehicles among the models that ``liked`` gives for a user."""
        best = {u: [v for v, _ in views.most_common() if v[0] in liked(u) and v not in known[u]][:10] for u in new}
        return sum(v in best[u] for u, v in new.items())

    by_popularity, by_taste = hits_among(lambda u: range(12)), hits_among(lambda u: (u % 6 * 2, u % 6 * 2 + 1))
    assert hits > 1.5 * by_popularity and hits > 0.75 * by_taste, (hits, by_popularity, by_taste, len(new))
