import pytest
from pyspark.sql import functions as F

from tickvault.operators import screener as S

STATS = ("coin_id string, symbol string, name string, percent_change double, dollar_change double, "
         "rank_change int, avg_volume double, market_cap_usd double, volatility_percent double, end_rank int, "
         "end_price double")


def stats(spark, rows):
    full = [r + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, STATS)


def test_up_percent_threshold_and_order(spark):
    df = stats(spark, [("btc", "btc", "B", 5.0), ("eth", "eth", "E", 4.99), ("sol", "sol", "S", 25.0), ("xrp", "xrp", "X", None)])
    out = S.run_analysis(df, "price", "increased_by_percent", 5).orderBy("position").collect()
    assert [r.coin_id for r in out] == ["sol", "btc"] and [r.position for r in out] == [1, 2]


def test_rank_declined(spark):
    df = stats(spark, [("btc", "b", "B", None, None, -5), ("eth", "e", "E", None, None, -3), ("sol", "s", "S", None, None, -2)])
    out = S.run_analysis(df, "market_cap_rank", "declined_by", 3).orderBy("position").collect()
    assert [r.coin_id for r in out] == ["btc", "eth"]


def test_filters_null_fails_bound(spark):
    df = stats(spark, [("btc", "b", "B", 1.0, None, None, 10.0, 100.0), ("eth", "e", "E", 1.0, None, None, 500.0, 1000.0),
                       ("sol", "s", "S", 1.0, None, None, 500.0, None)])
    out = S.screen_filters(df, min_market_cap=500, min_avg_volume=100).collect()
    assert [r.coin_id for r in out] == ["eth"]


def test_page_and_summary(spark):
    df = stats(spark, [(f"c{i}", f"s{i}", f"N{i}", float(i)) for i in range(1, 8)])
    matches = S.run_analysis(df, "price", "increased_by_percent", 0)
    page = S.screen_page(matches, None, "asc", 3, 3).orderBy("page_position").collect()
    assert [r.percent_change for r in page] == [4.0, 3.0, 2.0]
    summary = S.screen_summary(matches).first()
    assert summary.match_count == 7 and summary.mean_percent_change == 4.0
    assert (summary.largest_change, summary.largest_symbol, summary.smallest_change) == (7.0, "s7", 1.0)


def test_summary_of_nothing(spark):
    summary = S.screen_summary(stats(spark, [("a", "a", "A", 1.0)]).filter("false").withColumn("position", F.lit(1))).first()
    assert summary.match_count == 0 and summary.mean_percent_change is None and summary.largest_symbol is None


def test_sort_nulls_last_both_ways(spark):
    df = stats(spark, [("a", "a", "A", 1.0, None, None, None), ("b", "b", "B", 2.0, None, None, 5.0), ("c", "c", "C", 3.0, None, None, 7.0)])
    matches = S.run_analysis(df, "price", "increased_by_percent", 0)
    asc = [r.coin_id for r in S.screen_page(matches, "avg_volume", "asc", 10, 0).orderBy("page_position").collect()]
    desc = [r.coin_id for r in S.screen_page(matches, "avg_volume", "desc", 10, 0).orderBy("page_position").collect()]
    assert asc == ["b", "c", "a"] and desc == ["c", "b", "a"]


def test_unknown_pair_and_missing_threshold(spark):
    df = stats(spark, [("a", "a", "A", 1.0)])
    with pytest.raises(ValueError):
        S.run_analysis(df, "market_cap", "top_n")
    with pytest.raises(ValueError):
        S.run_analysis(df, "price", "increased_by_percent", None)


def test_export_text_is_spreadsheet_safe(spark):
    cols = ("position int, symbol string, name string, start_date date, end_date date, start_price double, "
            "end_price double, dollar_change double, percent_change double, avg_price double, avg_volume double, "
            "volatility_percent double, start_rank int, end_rank int, rank_change int, market_cap_usd double, "
            "observation_count bigint")
    import datetime as dt
    df = spark.createDataFrame([(1, "=cmd", "-Name", dt.date(2026, 3, 1), dt.date(2026, 3, 2), 1e-8, 50000000.0, -10.0,
                                 -10.0, None, 5.0, 1.0, 3, None, None, 1.5e11, 2)], cols)
    row = S.export_rows(df).first()
    assert row.symbol == "'=cmd" and row.name == "'-Name"
    assert row.dollar_change == "-10" and row.percent_change == "-10"
    assert row.start_price == "0.00000001" and row.end_price == "50000000"
    assert row.avg_price == "" and row.end_rank == "" and row.market_cap_usd == "150000000000"


@pytest.mark.parametrize("sort_order", ["asc", "desc"])
def test_pages_at_any_offset_follow_the_full_sort(spark, sort_order):
    # 60 matches: volumes with ties and NULLs, so coin_id breaks ties and NULLs go last either way.
    rows = [(f"c{i:02d}", f"s{i}", f"n{i}", 1.0, 1.0, 0, None if i % 7 == 0 else float(i % 5)) for i in range(60)]
    matches = stats(spark, rows)
    present = [r for r in rows if r[6] is not None]
    present.sort(key=lambda r: r[0])
    present.sort(key=lambda r: r[6], reverse=sort_order == "desc")
    expected = [r[0] for r in present] + sorted(r[0] for r in rows if r[6] is None)
    for offset in (0, 25, 50, 59):
        page = S.screen_page(matches, "avg_volume", sort_order, 25, offset).collect()
        got = [r.coin_id for r in sorted(page, key=lambda r: r.page_position)]
        assert got == expected[offset:offset + 25]
        assert sorted(r.page_position for r in page) == list(range(1, len(got) + 1))
