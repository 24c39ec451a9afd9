import datetime as dt

from tickvault.operators import signals as M

LIVE = ("staging_id bigint, coin_id string, symbol string, price_change_percentage_24h double, "
        "volume_24h_usd double, market_cap_usd double")


def live(spark, rows):
    return spark.createDataFrame([(i + 1,) + r for i, r in enumerate(rows)], LIVE)


def test_direction_rules(spark):
    cases = [
        ([1.0] * 70 + [-1.0] * 20, "positive"),   # mean up, more gainers
        ([10.0] * 16 + [-1.0] * 63, "mixed"),     # mean up, more losers
        ([None, 0.0], "neutral"),                 # nothing moved
        ([-2.0] * 5 + [1.0], "negative"),
    ]
    for changes, expected in cases:
        df = live(spark, [(f"c{i}", "c", c, 1.0, 1.0) for i, c in enumerate(changes)])
        assert M.market_breadth(df).first().direction == expected


def test_breadth_and_movers(spark):
    df = live(spark, [("btc", "btc", 5.0, 10.0, 1.0), ("eth", "eth", -3.0, 10.0, 1.0), ("sol", "sol", 10.0, 10.0, 1.0),
                      ("ada", "ada", -8.0, 10.0, 1.0), ("doge", "doge", None, 10.0, 1.0)])
    b = M.market_breadth(df).first()
    assert (b.gainers, b.losers, b.unchanged) == (2, 2, 1)
    movers = M.top_movers_24h(df).orderBy("side", "position").collect()
    assert [(r.side, r.coin_id) for r in movers] == [("gainers", "sol"), ("gainers", "btc"), ("losers", "ada"), ("losers", "eth")]
    assert movers[0].volume_share_percent == 20.0


def test_positive_momentum_uses_exact_median(spark):
    df = live(spark, [("a", "a", 10.0, 1000.0, 1.0), ("b", "b", 1.0, 1.0, 1.0), ("c", "c", -5.0, 2000.0, 1.0), ("d", "d", None, 1.0, 1.0)])
    med = M.exact_median(M.live_signals_input(df), "volume_24h_usd", "staging_id").first()
    assert med.median == 500.5
    assert [r.coin_id for r in M.positive_momentum(df).collect()] == ["a"]


def test_unusual_activity(spark):
    df = live(spark, [("a", "a", 1.0, 600.0, 1000.0), ("b", "b", 1.0, 100.0, 1000.0), ("c", "c", 1.0, 500.0, 0.0), ("d", "d", 1.0, 500.0, None)])
    assert [r.coin_id for r in M.unusual_activity(df).collect()] == ["a"]


def test_daily_moves(spark):
    obs = spark.createDataFrame(
        [("x", dt.date(2026, 1, 1), 100.0), ("x", dt.date(2026, 1, 2), 110.0), ("x", dt.date(2026, 1, 5), 99.0),
         ("z", dt.date(2026, 1, 1), 0.0), ("z", dt.date(2026, 1, 2), 50.0), ("y", dt.date(2026, 1, 1), 3.0)],
        "coin_id string, snapshot_date date, price_usd double")
    got = {r.coin_id: (r.avg_daily_movement, r.pair_count) for r in M.avg_daily_movement(obs).collect()}
    assert abs(got["x"][0] - 10.0) < 1e-9 and got["x"][1] == 2
    assert got["z"] == (None, 0) and got["y"] == (None, 0)


def test_class_boundaries(spark):
    rows = spark.createDataFrame(
        [("a", 2.0, 5.0, 1.0, 1e10, 120.0, 100.0), ("b", -2.0, 20.0, 10.0, 1e9, 80.0, 100.0),
         ("c", 2.01, 20.1, 10.1, 5e7, 100.0, 0.0), ("d", None, None, None, None, None, None)],
        "coin_id string, trend_percent double, volatility_percent double, liquidity_percent double, "
        "market_cap_usd double, live_volume double, avg_volume double")
    got = {r.coin_id: (r.trend, r.volatility, r.liquidity, r.market_tier, r.volume_trend) for r in M.classify(rows).collect()}
    assert got["a"] == ("neutral", "medium", "medium", "large_cap", "rising")
    assert got["b"] == ("neutral", "medium", "medium", "mid_cap", "falling")
    assert got["c"] == ("bullish", "high", "high", "small_cap", "unknown")
    assert got["d"] == ("unknown",) * 5
