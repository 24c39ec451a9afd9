import datetime as dt

from pyspark.sql import functions as F

from tickvault.functions.metrics import chg, date_from_key, date_key_of, pct, seq_key, symbol_key, ts_lit, utc_date
from tickvault.operators.ordering import global_position


def test_pct_and_chg(spark):
    df = spark.createDataFrame([(50.0, 200.0, 100.0, 90.0), (50.0, 0.0, 0.0, 50.0)], "n double, d double, a double, b double")
    rows = df.select(pct("n", "d").alias("p"), chg("a", "b").alias("c")).collect()
    assert rows[0].p == 25.0 and rows[0].c == -10.0
    assert rows[1].p is None and rows[1].c is None


def test_dates_and_keys(spark):
    df = spark.createDataFrame([(20270101,)], "k int")
    row = df.select(date_from_key("k").alias("d"), date_key_of(date_from_key("k")).alias("k2")).first()
    assert row.d == dt.date(2027, 1, 1) and row.k2 == 20270101


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(utc_date(ts_lit("2026-03-30T02:00:00Z")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2026, 3, 30)


def test_seq_key_orders_by_time_then_tiebreak(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 0, 0, 1), 5), (1, dt.datetime(2026, 1, 1, 0, 0, 1), 3), (1, dt.datetime(2026, 1, 1), 9)],
        "g int, ts timestamp, k bigint")
    row = df.groupBy("g").agg(
        F.max_by("k", seq_key("ts", "k")).alias("last_high"),
        F.max_by("k", seq_key("ts", "k", tiebreak_descending=True)).alias("last_low"),
        F.min_by("k", seq_key("ts", "k")).alias("first")).first()
    assert (row.last_high, row.last_low, row.first) == (5, 3, 9)


def test_symbol_key_trims_all_white_space(spark):
    df = spark.createDataFrame([(" btc\t",), ("Eth\n",)], "s string")
    assert [r.k for r in df.select(symbol_key("s").alias("k")).collect()] == ["BTC", "ETH"]


def test_global_position_matches_a_single_sort(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in global_position(df, order).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_global_position_of_many_rows_with_further_columns(spark):
    df = spark.range(400_000, numPartitions=6).select(
        (F.col("id") * 7919 % 400_009).alias("k"), F.col("id"), F.concat(F.lit("row "), F.col("id")).alias("text"))
    numbered = global_position(df, [F.col("k").asc()], "n", "bigint")
    rows = numbered.select("k", "n").toPandas().sort_values("k")
    assert rows["n"].tolist() == list(range(1, 400_001))
