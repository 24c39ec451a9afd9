import datetime as dt
from decimal import Decimal

from tickvault.operators import health as H
from tickvault.operators import warehouse as W

VERSIONS = ("coin_key bigint, coin_id string, symbol string, name string, valid_from timestamp, valid_to timestamp, "
            "is_current boolean, image_url string")
STAGED = ("coin_id string, symbol string, name string, image_url string, run_id bigint, staging_id bigint, "
          "ingested_at timestamp")
T0 = dt.datetime(2026, 1, 1)


def version(spark, existing, staged):
    v = spark.createDataFrame(existing, VERSIONS)
    s = spark.createDataFrame(staged, STAGED)
    return W.version_staged_rows(v, s)


def test_type2_rules(spark):
    existing = [(1, "old", "o", "Old", T0, None, True, "img0"), (2, "same", "s", "Same", T0, None, True, "a.png")]
    staged = [
        ("new", "n", "New", None, 10, 1, T0 + dt.timedelta(days=1)),          # new coin
        ("same", "s", "Same", "b.png", 10, 2, T0 + dt.timedelta(days=1)),    # image only
        ("same", "s", "Same", None, 11, 3, T0 + dt.timedelta(days=2)),       # NULL image keeps it
        ("old", "o", "Old v2", None, 10, 4, T0 + dt.timedelta(days=1)),      # rename with NULL image
    ]
    actions, dim = version(spark, existing, staged)
    acts = {(r.coin_id, r.staging_id): r.action for r in actions.collect()}
    assert acts == {("new", 1): "inserted", ("same", 2): "unchanged", ("same", 3): "unchanged", ("old", 4): "updated"}
    d = {(r.coin_id, r.version_no): r for r in dim.collect()}
    assert d[("same", 1)].image_url == "b.png" and d[("same", 1)].is_current
    assert d[("old", 1)].is_current is False and d[("old", 1)].valid_to == T0 + dt.timedelta(days=1)
    assert d[("old", 2)].image_url == "img0" and d[("old", 2)].is_current and d[("old", 1)].coin_key == 1


def test_a_b_a_makes_three_versions(spark):
    staged = [("c", "c", n, None, r, r, T0 + dt.timedelta(hours=r)) for r, n in [(1, "A"), (2, "B"), (3, "A")]]
    _, dim = version(spark, [], staged)
    rows = sorted(dim.collect(), key=lambda r: r.version_no)
    assert [r.name for r in rows] == ["A", "B", "A"] and [r.is_current for r in rows] == [False, False, True]


def test_same_instant_versions_are_a_microsecond_apart(spark):
    staged = [("c", "c", "A", None, 1, 1, T0), ("c", "c", "B", None, 1, 2, T0)]
    _, dim = version(spark, [], staged)
    rows = sorted(dim.collect(), key=lambda r: r.version_no)
    assert rows[1].valid_from - rows[0].valid_from == dt.timedelta(microseconds=1)
    assert rows[0].valid_to == rows[1].valid_from


def test_first_load_of_a_day_wins(spark):
    staged = spark.createDataFrame(
        [(1, 10, "x", "x", "X", Decimal("100"), T0), (2, 11, "x", "x", "X v2", Decimal("120"), T0 + dt.timedelta(hours=6))],
        "staging_id bigint, run_id bigint, coin_id string, symbol string, name string, current_price decimal(38,18), "
        "ingested_at timestamp")
    from pyspark.sql import functions as F
    rows = staged.select("*", F.lit(None).cast("decimal(38,8)").alias("market_cap"),
                         F.lit(None).cast("decimal(38,8)").alias("total_volume"),
                         F.lit(None).cast("decimal(38,8)").alias("circulating_supply"),
                         F.lit(None).cast("int").alias("market_cap_rank"), F.lit(None).cast("string").alias("image_url"),
                         F.lit(dt.date(2026, 1, 1)).alias("snapshot_date"))
    versions = spark.createDataFrame([], VERSIONS)
    facts = spark.createDataFrame([], "fact_key bigint, date_key int, coin_key bigint")
    actions, dim = W.version_staged_rows(versions, rows)
    new = W.new_daily_facts(rows, actions, dim, facts, versions).collect()
    assert len(new) == 1 and new[0].price_usd == Decimal("100.00000000") and new[0].name == "X"
    assert dim.count() == 2


def test_calendar_row(spark):
    row = W.calendar_rows(spark.createDataFrame([(dt.date(2027, 1, 1),)], "full_date date")).first()
    assert (row.year, row.week_of_year, row.day_of_week, row.day_name, row.month_name, row.is_weekend) == \
        (2027, 53, 5, "Friday", "January", False)


def test_missing_dates(spark):
    def facts(keys):
        return spark.createDataFrame([(k,) for k in keys], "date_key int")
    got = [r.missing_date for r in H.missing_dates(facts([20260720]), "2026-07-24").orderBy("missing_date").collect()]
    assert got == [dt.date(2026, 7, 21), dt.date(2026, 7, 22), dt.date(2026, 7, 23)]
    assert H.missing_dates(facts([20260723]), "2026-07-24").count() == 0
    assert H.missing_dates(facts([]), "2026-07-24").count() == 0


def test_inverted_backfill_range_is_empty(spark):
    coins = spark.createDataFrame([("a",)], "coin_id string")
    assert W.date_range_plan(coins, "2026-01-05", "2026-01-01").count() == 0
    assert W.date_range_plan(coins, "2026-01-01", "2026-01-03").count() == 3


def test_stale_boundary(spark):
    versions = spark.createDataFrame(
        [(1, "a", "a", "A", T0, None, True, None), (2, "b", "b", "B", T0, None, True, None),
         (3, "c", "c", "C", T0, None, True, None), (4, "d", "d", "D", T0, None, True, None)], VERSIONS)
    facts = spark.createDataFrame([(20260110, 1), (20260107, 2), (20260106, 3)], "date_key int, coin_key bigint")
    got = {r.coin_id: r.days_behind for r in H.stale_coins(facts, versions).collect()}
    assert got == {"c": 4, "d": None}


OUTCOMES = "coin_id string, snapshot_date date, outcome string"


def test_backfill_run_record_lists_first_twenty_failures(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(25)]
    failed = [("c", d, "failed") for d in days]
    record = W.backfill_run_summary(spark.createDataFrame(failed + [("a", days[0], "skipped")], OUTCOMES)).collect()
    assert len(record) == 1
    r = record[0]
    assert (r.loaded, r.skipped, r.failed, r.status) == (0, 1, 25, "failed")
    listed = r.error_message.removeprefix("failed pairs: ").split(", ")
    assert listed == [f"c@{d.isoformat()}" for d in days[:20]]


def test_backfill_run_record_succeeds_when_anything_loaded(spark):
    rows = [("a", dt.date(2026, 1, 1), "loaded"), ("b", dt.date(2026, 1, 1), "failed")]
    r = W.backfill_run_summary(spark.createDataFrame(rows, OUTCOMES)).collect()[0]
    assert (r.loaded, r.failed, r.status, r.error_message) == (1, 1, "succeeded", "failed pairs: b@2026-01-01")
    empty = W.backfill_run_summary(spark.createDataFrame([], OUTCOMES)).collect()[0]
    assert (empty.loaded, empty.skipped, empty.failed, empty.status, empty.error_message) == (0, 0, 0, "succeeded", None)


def test_recovery_status_matches_outcomes(spark, data_dir):
    import os

    from tickvault.plans import analytics
    from tickvault.plans.loading import HEALTH_TODAY

    wh = analytics._wh(spark, os.path.join(data_dir, "sf0.01"))
    args = (wh.payload_landings, wh.coin_versions, wh.daily_facts, HEALTH_TODAY)
    status = W.recovery_status(*args).collect()
    assert len(status) == 1
    s = status[0]
    missing = sorted(r.missing_date for r in H.missing_dates(wh.daily_facts, HEALTH_TODAY).collect())
    outcomes = W.gap_outcomes(*args).collect()
    loaded = {d: sum(1 for o in outcomes if o.snapshot_date == d and o.outcome == "loaded") for d in missing}
    failed = {d: sorted(o.coin_id for o in outcomes if o.snapshot_date == d and o.outcome == "failed") for d in missing}
    completed = [d for d in missing if loaded[d] > 0 or not failed[d]]
    assert s.missing_dates == missing and s.dates_completed == completed
    assert s.status == ("completed" if completed == missing else "partial_failure")
    assert s.failed_pairs == sum(map(len, failed.values()))
    pairs = sorted((r.snapshot_date, r.coin_id) for r in W.recovery_failures(*args).collect())
    assert pairs == [(d, c) for d in missing for c in failed[d]]
    assert s.expected_latest_daily_date == H.as_date(HEALTH_TODAY) - dt.timedelta(days=1)


def test_recovery_status_of_an_empty_warehouse(spark):
    facts = spark.createDataFrame([], "fact_key bigint, date_key int, coin_key bigint, price_usd decimal(20,8), "
                                      "dw_loaded_at timestamp")
    versions = spark.createDataFrame([], VERSIONS)
    landings = spark.createDataFrame([], "landing_id bigint, run_id bigint, fetched_at timestamp, endpoint string, "
                                         "vs_currency string, coin_id string, request_date date, days int, body string, "
                                         "fetch_error string")
    s = W.recovery_status(landings, versions, facts, "2026-03-31").collect()[0]
    assert (s.status, s.last_daily_snapshot_date, s.expected_latest_daily_date) == ("completed", None, None)
    assert (s.missing_dates, s.dates_completed, s.failed_pairs) == ([], [], 0)


def test_another_payload_of_a_staged_run_is_added(spark):
    early, late = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 11)
    ingested = spark.createDataFrame([(1, 7, early, "a"), (2, 7, late, "b")], "landing_id bigint, run_id bigint, ingested_at timestamp, coin_id string")
    staged = spark.createDataFrame([(7, early, "a")], "run_id bigint, ingested_at timestamp, coin_id string")
    assert [r.landing_id for r in W.not_staged(ingested, staged).collect()] == [2]
    assert W.not_staged(ingested, ingested).count() == 0
