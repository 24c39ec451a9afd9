from tickvault.operators import warehouse as W
from tickvault.sources import payloads as PL

LANDINGS = ("landing_id bigint, run_id bigint, fetched_at timestamp, endpoint string, vs_currency string, coin_id string, "
            "request_date date, days int, body string, fetch_error string")


def landings(spark, rows):
    # The payload bodies in these tests are made up for the test, shaped like vendor responses.
    import datetime as dt
    full = [(i + 1, 1, dt.datetime(2026, 1, 1, 0, i), ep, "usd", coin, None, None, body, None)
            for i, (ep, coin, body) in enumerate(rows)]
    return spark.createDataFrame(full, LANDINGS)


def test_chart_matches_by_millisecond(spark):
    body = '{"prices": [[1753300800000, 10.5]], "market_caps": [], "total_volumes": [[1753300800001, 7]]}'
    row = PL.parse_chart(landings(spark, [(PL.CHART, "x", body)])).first()
    assert row.price == 10.5 and row.market_cap is None and row.volume is None


def test_chart_last_duplicate_wins_and_bad_pairs_drop(spark):
    body = ('{"prices": [[1000, 1], [2000, null], ["3000", 3], [1000, 1.5]], '
            '"market_caps": [[1000, 5], [1000, 6]], "total_volumes": [[1000, 9]]}')
    rows = PL.parse_chart(landings(spark, [(PL.CHART, "x", body)])).orderBy("position").collect()
    assert [(r.position, r.price, r.market_cap, r.volume) for r in rows] == [(0, 1.0, 6.0, 9.0), (3, 1.5, 6.0, 9.0)]


def test_chart_work_grows_with_its_length(spark):
    """Each pair meets the next one only; looking through the series for every pair takes minutes here."""
    import json
    import time
    n = 20_000
    series = [[1000 * i, i] for i in range(n)]
    caps = [*series, [0, 7]]
    df = landings(spark, [(PL.CHART, "x", json.dumps({"prices": series[-3:] + series[:1], "market_caps": caps, "total_volumes": series}))])
    PL.parse_chart(landings(spark, [(PL.CHART, "x", '{"prices": [[1, 1]]}')])).orderBy("position").collect()  # Python workers start here
    started = time.monotonic()
    rows = PL.parse_chart(df).orderBy("position").collect()
    assert [(r.price, r.market_cap, r.volume) for r in rows] == [(n - 3, n - 3, n - 3), (n - 2, n - 2, n - 2), (n - 1, n - 1, n - 1), (0, 7, 0)]
    assert time.monotonic() - started < 30


def test_snapshot_validation_reasons(spark):
    body = ('[{"id": "a", "symbol": "a", "name": "A", "current_price": -1},'
            ' {"id": "b", "symbol": "b", "name": "B", "current_price": 1, "market_cap_rank": 0},'
            ' {"id": "c", "symbol": "c", "name": "C", "current_price": 1, "market_cap": -5},'
            ' {"id": "d", "symbol": "d", "name": "D", "current_price": 1, "total_volume": -1},'
            ' {"id": "e", "symbol": "e", "name": "E", "current_price": 0}]')
    parsed = PL.parse_snapshots(landings(spark, [(PL.MARKETS, None, body)]))
    got = {r.coin_id: (r.reasons, r.payload_valid) for r in W.validate_quotes(parsed).collect()}
    assert got["a"][0] == ["negative_price"] and got["b"][0] == ["bad_rank"]
    assert got["c"][0] == ["negative_market_cap"] and got["d"][0] == ["negative_volume"]
    assert got["e"] == ([], False)


def test_strict_json_and_numeric_strings(spark):
    good = '[{"id": "a", "symbol": "a", "name": "A", "current_price": "12.5", "market_cap_rank": 3}]'
    trailing = good + "\n<!-- cache miss -->"
    quoted = "[{'id': 'a', 'symbol': 'a', 'name': 'A', 'current_price': 1}]"
    error = '{"error": "rate limited"}'
    df = landings(spark, [(PL.MARKETS, None, good), (PL.MARKETS, None, trailing), (PL.MARKETS, None, quoted),
                          (PL.MARKETS, None, error), (PL.MARKETS, None, None)])
    parsed = {r.landing_id: r for r in PL.parse_snapshots(df).collect()}
    assert parsed[1].is_list and parsed[1].current_price == 12.5
    assert [parsed[i].is_list for i in (2, 3, 4, 5)] == [False] * 4
    staged = W.snapshot_ingest(df).collect()
    assert len(staged) == 1 and str(staged[0].current_price).startswith("12.5")


def test_exact_numbers_are_read_once_for_checks_and_values(spark):
    """And only numbers, also as text, are numbers."""
    values = ['1.5', '"2.5"', 'true', '"true"', '"NaN"', '"Infinity"', '1e999', '{"a": 1}', '[1]', 'null', '""', '-0']
    body = ", ".join(f'{{"id": "c{i}", "symbol": "c", "name": "C", "current_price": 1, "market_cap": {v}}}' for i, v in enumerate(values))
    checked = W.checked_elements(landings(spark, [(PL.MARKETS, None, f"[{body}]")]))
    got = [None if r.market_cap is None else float(r.market_cap) for r in checked.orderBy("position").collect()]
    assert got == [1.5, 2.5, *[None] * 9, 0.0]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.market_cap, DecimalType(38,8)") == 1


def test_repeated_payload_is_staged_once(spark):
    good = '[{"id": "a", "symbol": "a", "name": "A", "current_price": 1}]'
    df = landings(spark, [(PL.MARKETS, None, good), (PL.MARKETS, None, good)])
    rows = W.snapshot_ingest(df).collect()
    assert [r.landing_id for r in rows] == [1]


def test_history_no_data_and_missing_text(spark):
    import datetime as dt
    bodies = ['{"id": "a", "market_data": {"current_price": {"eur": 1}}}',
              '{"id": "a", "symbol": "a", "market_data": {"current_price": {"usd": 2.5}, "market_cap": {"usd": 10}}}',
              'not json']
    df = landings(spark, [(PL.HISTORY, "a", b) for b in bodies]).withColumn(
        "request_date", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(dt.date(2026, 1, 2)))
    rows = {r.landing_id: r for r in PL.parse_history(df).collect()}
    assert rows[1].has_data is False and rows[1].symbol == "" and rows[1].name == ""
    assert rows[2].current_price == 2.5 and rows[2].market_cap == 10.0 and rows[2].name == ""
    assert rows[3].parsed is False and rows[3].coin_id is None


def test_each_payload_is_staged_or_quarantined(spark):
    def coin(**changes):
        import json
        return json.dumps([{"id": "a", "symbol": "a", "name": "A", "current_price": 1} | changes])

    bodies = {
        coin(): None,
        '[{"id": "a", "id": "b", "symbol": "b", "name": "B", "current_price": 2}]': None,  # the last id counts
        coin(market_cap_rank="3"): None,
        coin(current_price=True): ["missing_price", "unreadable_current_price"],
        coin(current_price="NaN"): ["missing_price", "unreadable_current_price"],
        coin(current_price=1e30): ["unreadable_current_price"],
        coin(market_cap="abc"): ["unreadable_market_cap"],
        coin(market_cap_rank=2.5): ["unreadable_market_cap_rank"],
        coin(current_price=float("nan")): ["not_a_list"],
        "[]": ["empty_list"],
        "[7]": ["not_an_object"],
        "[null]": ["not_an_object"],
        "{}": ["not_a_list"],
    }
    df = landings(spark, [(PL.MARKETS, None, body) for body in bodies])
    staged = {r.landing_id: r.coin_id for r in W.snapshot_ingest(df).collect()}
    refused = {r.landing_id: r.reasons for r in W.quarantine(df).collect()}
    assert staged == {1: "a", 2: "b", 3: "a"}
    assert refused == {i + 1: reasons for i, reasons in enumerate(bodies.values()) if reasons}
    parsed = {r.landing_id: r for r in PL.parse_snapshots(df).collect()}
    assert parsed[2].coin_id == "b" and parsed[8].market_cap_rank is None and parsed[4].current_price is None
    assert not parsed[9].is_list and 10 not in parsed and parsed[11].coin_id is None


def test_repeated_keys_keep_chart_points(spark):
    body = '{"prices": [], "prices": [[1000, 1.5]], "market_caps": [], "total_volumes": []}'
    assert [r.price for r in PL.parse_chart(landings(spark, [(PL.CHART, "x", body)])).collect()] == [1.5]
