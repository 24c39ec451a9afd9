"""Values of the summary, coverage, profile, attention and health reports on hand-built rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tickvault.operators import commentary as N
from tickvault.operators import health as H
from tickvault.operators import periods as P
from tickvault.operators import signals as M
from tickvault.operators import warehouse as W
from tickvault.operators.views import daily_observations
from tickvault.sources.tables import SCHEMAS, schema_of

NOW = dt.datetime(2026, 3, 30)


def frame(spark, table, rows=()):
    """Rows of a table given as dictionaries; what is left out is null."""
    names = schema_of(table).names
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table])


@pytest.fixture
def coins(spark):
    return frame(spark, "coin_versions", [
        {"coin_key": k, "coin_id": c, "symbol": c, "name": c, "valid_from": NOW, "is_current": True} for k, c in enumerate("abc", 1)])


def daily(spark, *rows):
    return frame(spark, "daily_facts", [
        {"fact_key": i, "date_key": d, "coin_key": c, "price_usd": Decimal(p), "volume_24h_usd": None if v is None else Decimal(v), "dw_loaded_at": NOW}
        for i, (d, c, p, v) in enumerate(rows)])


def intraday(spark, *rows):
    return frame(spark, "intraday_facts", [
        {"intraday_key": i, "coin_key": c, "observation_timestamp": NOW + dt.timedelta(hours=h), "price_usd": Decimal(p), "loaded_at": NOW}
        for i, (c, h, p) in enumerate(rows)])


WINDOW = ("2026-03-30T00:00:00Z", "2026-03-30T12:00:00Z")


def test_leaders_summary(spark, coins):
    facts = daily(spark, (20260329, 1, 1, None), (20260328, 2, 1, None))
    runs = frame(spark, "pipeline_runs", [
        {"run_id": i, "pipeline_name": n, "started_at": NOW, "finished_at": NOW + dt.timedelta(hours=i), "status": s}
        for i, (n, s) in enumerate([("warehouse_load", "succeeded"), ("warehouse_load", "succeeded"), ("warehouse_load", "failed"), ("intraday_ingest", "succeeded")])])
    points = intraday(spark, (1, 0, 10), (1, 12, 11), (2, 1, 10), (2, 2, 11), (3, 1, 10), (3, 2, 8), (3, 13, 99))
    row = P.leaders_summary(facts, coins, runs, points, *WINDOW).collect()
    assert len(row) == 1
    assert tuple(row[0])[:3] == (2, NOW + dt.timedelta(hours=1), "a") and row[0].worst_coin_id == "c"
    assert (row[0].best_change, row[0].worst_change, row[0].mean_change) == pytest.approx((10, -20, 0))
    empty = P.leaders_summary(facts.limit(0), coins, runs.limit(0), points.limit(0), *WINDOW).first()
    assert tuple(empty) == (0, None, None, None, None, None, None)


def test_leaders_coverage(spark, coins):
    def reasons(facts, points):
        rows = P.leaders_coverage(facts, coins, points, "2026-03-31T00:00:00Z", 7, *WINDOW).collect()
        return {r.grain: (r.qualifying, r.earliest, r.latest, r.reason) for r in rows}

    facts = daily(spark, (20260324, 1, 1, None), (20260330, 1, 1, None), (20260323, 2, 1, None), (20260326, 2, 1, None))
    got = reasons(facts, intraday(spark, (1, 3, 1), (2, 4, 1)))
    assert got == {"daily": (1, dt.datetime(2026, 3, 24), dt.datetime(2026, 3, 30), None),
                   "intraday": (0, NOW + dt.timedelta(hours=3), NOW + dt.timedelta(hours=4), "too_few_observations")}
    none = reasons(facts.limit(0), intraday(spark, (1, 13, 1)))
    assert none == {"daily": (0, None, None, "no_daily_data"), "intraday": (0, None, None, "no_intraday_data")}


LIVE = ("staging_id bigint, coin_id string, symbol string, name string, price_usd double, price_change_percentage_24h double, market_cap_usd double, "
        "volume_24h_usd double, market_cap_rank int")


def live(spark, *rows):
    return spark.createDataFrame([(i, c, c, c, 12.0, change, cap, volume, i) for i, (c, change, cap, volume) in enumerate(rows, 1)], LIVE)


def test_attention_list(spark):
    quotes = live(spark, ("a", 5.0, 100.0, 60.0), ("b", 9.0, 1000.0, 10.0), ("c", 1.0, 0.0, 20.0), ("d", -3.0, 10.0, 10.0))
    got = {(r.category, r.position): r.coin_id for r in M.attention_list(quotes).collect()}
    assert got == {("momentum", 1): "a", ("momentum", 2): "c", ("most_active", 1): "a", ("most_active", 2): "c", ("most_active", 3): "b",
                   ("unusual_activity", 1): "d", ("unusual_activity", 2): "a"}


def test_coin_profile(spark, coins):
    facts = daily(spark, (20260301, 1, 10, 4), (20260302, 1, 20, None), (20260305, 1, 15, 8), (20260301, 2, 0, 1))
    quotes = live(spark, ("a", 1.0, 200.0, 50.0), ("a", 2.0, 1.0, 1.0), ("b", None, 0.0, 5.0), ("new", None, None, None))
    got = {r.coin_id: r for r in M.coin_profile(quotes, daily_observations(facts, coins)).collect()}
    a, b, new = got["a"], got["b"], got["new"]
    assert (a.observation_count, a.trend_percent, a.volatility_percent, a.liquidity_percent, a.avg_volume) == (3, 50.0, 100.0, 25.0, 6.0)
    assert (a.distance_from_high_percent, a.distance_from_low_percent, a.avg_daily_movement) == pytest.approx((-40, 20, 62.5))
    assert (b.observation_count, b.trend_percent, b.liquidity_percent, b.distance_from_low_percent, b.avg_daily_movement) == (1, None, None, None, None)
    assert new.observation_count == 0 and new.trend_percent is None and len(got) == 3


def test_health_report(spark, coins):
    def status(runs, facts, points, versions):
        rows = H.health_report(runs, facts, points, versions, "2026-03-31T00:00:00Z", "2026-03-31").collect()
        return {r.check: r.status for r in rows}

    fine = frame(spark, "pipeline_runs", [{"run_id": 1, "pipeline_name": "x", "started_at": NOW, "status": "succeeded"}])
    broken = frame(spark, "pipeline_runs", [{"run_id": 1, "pipeline_name": "x", "started_at": NOW, "status": "failed"}])
    facts = daily(spark, (20260330, 1, 1, None), (20260330, 2, 1, None), (20260330, 3, 1, None))
    repeated, points = facts.union(facts), intraday(spark, (1, 1, 1))
    names = ["recent_failures", "duplicates", "stale_coins", "date_gaps", "overall"]
    assert status(fine, facts, points, coins) == dict.fromkeys(names, "healthy")
    assert status(broken, repeated, points, coins) == dict(zip(names, ["warning", "error", "healthy", "healthy", "error"]))
    old = daily(spark, (20260320, 1, 1, None), (20260329, 2, 1, None))
    assert status(fine, old, points, coins) == dict(zip(names, ["healthy", "healthy", "warning", "warning", "warning"]))
    assert status(fine, repeated, points.limit(0), coins)["duplicates"] == "error"
    assert status(fine, facts, points.limit(0), coins) == dict(zip(names, ["healthy", "unknown", "healthy", "healthy", "unknown"]))
    assert set(status(fine.limit(0), facts.limit(0), points.limit(0), coins.limit(0)).values()) == {"unknown"}


def test_history_is_staged_once_per_coin_and_date(spark):
    day = dt.date(2026, 1, 1)
    schema = ("landing_id bigint, coin_id string, snapshot_date date, run_id bigint, fetched_at timestamp, has_data boolean, symbol string, name string, "
              "current_price double, market_cap double, total_volume double, market_cap_rank int")
    rows = [(3, "a", day, 1, NOW, True, "a", "A", 3.0, None, None, None), (2, "a", day, 1, NOW, True, "a", "A", 2.0, 0.0, 0.0, 1),
            (1, "a", day, 1, NOW, True, "a", "A", -1.0, None, None, None), (4, "b", day, 1, NOW, True, "b", "B", 1.0, -1.0, None, None),
            (5, "c", day, 1, NOW, True, "c", "C", 1.0, None, None, 0), (6, "d", day, 1, NOW, False, "d", "D", None, None, None, None)]
    assert [(r.landing_id, r.coin_id, r.current_price) for r in W.stage_history(spark.createDataFrame(rows, schema)).collect()] == [(2, "a", 2.0)]


def test_coin_prompts_and_fallbacks_state_the_figures(spark, coins):
    observations = daily_observations(daily(spark, (20260301, 1, 10, 4)), coins)
    profiles = M.coin_profile_rows(live(spark, ("a", 1.5, 200.0, 50.0), ("new", None, None, None)), observations)
    classes = M.classify(profiles)
    prompts = {r.subject_id: r for r in N.coin_prompts(profiles.select(*M.PROFILE_COLUMNS), classes).collect()}
    figures = json.loads(prompts["a"].user_prompt.split("<metrics>")[1].split("</metrics>")[0])
    assert (figures["symbol"], figures["live_price"], figures["liquidity"], figures["observation_count"]) == ("A", 12.0, "high", 1)
    assert "coin_id" not in figures and set(prompts) == {"a", "new"}
    bullets = {r.subject_id: r.sections for r in N.coin_fallback(profiles.select(*M.PROFILE_COLUMNS), classes).collect()}
    assert bullets["a"]["performance"] == ["A moved +1.50% in 24 hours."] and bullets["a"]["market_position"] == ["A ranks #1 by market cap."]
    assert bullets["a"]["things_to_watch"] == ["The price is 20.00% above its recorded high."]
    assert bullets["new"]["performance"] == bullets["new"]["things_to_watch"] == [] and len(bullets["new"]["risk"]) == 1
