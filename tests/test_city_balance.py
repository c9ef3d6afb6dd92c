"""The bucket balance report agrees with the audit counts and the city buckets."""

from ridgeline.plans import city


def test_bucket_balance_adds_up(spark, odd):
    balance = {r["bucket"]: r for r in city.city_bucket_balance(spark, odd).collect()}
    audit = city.city_session_counts(spark, odd).first()
    assert set(balance) <= set(range(6))
    assert sum(r["sessions"] for r in balance.values()) == audit["sessions"]
    assert sum(r["events"] for r in balance.values()) == audit["events_before"]
    assert sum(r["kept_events"] for r in balance.values()) == audit["events_after"]
    assert sum(r["sessions"] - r["kept_sessions"] for r in balance.values()) == audit["showers_dropped"]
    per_bucket = {}
    for r in city.city_hash_buckets(spark, odd).collect():
        per_bucket[r["bucket"]] = per_bucket.get(r["bucket"], 0) + 1
    assert {b: r["cities"] for b, r in balance.items()} == per_bucket
