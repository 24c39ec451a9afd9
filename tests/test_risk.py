from tickvault.operators import risk as R

VALUED = ("account_id bigint, symbol string, current_price double, current_value double, cost double, "
          "unrealized_profit double, unrealized_percent double, allocation_percent double")
FIGURES = "account_id bigint, cash double, equity double, position_count bigint"


def test_diversification_scores(spark):
    rows = []
    for acct, n in [(1, 0), (2, 1), (3, 2), (4, 10)]:
        rows += [(acct, f"S{i}", 1.0, 10.0, 10.0, 0.0, 0.0, 100.0 / n) for i in range(n)]
    valued = spark.createDataFrame(rows, VALUED) if rows else None
    accounts = spark.createDataFrame([(a, 0) for a in (1, 2, 3, 4)], "id bigint, x int")
    got = {r.account_id: r.diversification_score for r in R.diversification(valued, accounts).collect()}
    assert got == {1: 0, 2: 0, 3: 5, 4: 9}


def test_health_levels_and_all_cash(spark):
    rows = [(i + 1, "A", 1.0, 1.0, 1.0, 0.0, 0.0, float(a)) for i, a in enumerate([5, 15, 30, 45, 60, 75])]
    for acct in range(1, 7):
        rows += [(acct, f"Z{k}", 1.0, 1.0, 1.0, 0.0, 0.0, 0.0) for k in range(20)]
    valued = spark.createDataFrame(rows, VALUED)
    accounts = spark.createDataFrame([(a, 0) for a in range(1, 8)], "id bigint, x int")
    got = {r.account_id: (r.concentration, r.health) for r in R.risk_level(valued, accounts).collect()}
    assert [got[a][1] for a in range(1, 7)] == ["excellent", "good", "balanced", "concentrated", "high_risk", "very_high_risk"]
    assert got[7] == ("unknown", "balanced")


def test_health_score_all_cash(spark):
    valued = spark.createDataFrame([], VALUED)
    figures = spark.createDataFrame([(1, 1000.0, 1000.0, 0)], FIGURES)
    row = R.health_score(valued, figures).first()
    assert (row.f_count, row.f_concentration, row.f_cash, row.f_profit, row.f_breadth, row.score) == (0.0, 25.0, 0.0, 0.0, 0.0, 25)


def test_position_extremes_ties_nulls_and_negatives(spark):
    rows = [
        (1, "BBB", 1.0, 50.0, 40.0, 10.0, 25.0, 50.0),
        (1, "AAA", 1.0, 50.0, 60.0, -10.0, -16.0, 50.0),    # same allocation as BBB: AAA wins the tie
        (1, "CCC", None, None, 5.0, None, None, None),      # unpriced: never picked
        (2, "ZZZ", 1.0, 10.0, 20.0, -10.0, -50.0, 100.0),
    ]
    valued = spark.createDataFrame(rows, VALUED)
    figures = spark.createDataFrame([(1, 0.0, 100.0, 3), (2, 0.0, 10.0, 1), (3, 10.0, 10.0, 0)], FIGURES)
    got = {r.account_id: (r.largest_symbol, r.smallest_symbol, r.top_winner, r.top_loser)
           for r in R.position_extremes(valued, figures).collect()}
    assert got == {1: ("AAA", "AAA", "BBB", "AAA"), 2: ("ZZZ", "ZZZ", "ZZZ", "ZZZ"), 3: (None, None, None, None)}


def test_best_and_worst_symbols_match_brute_force(spark, data_dir):
    import os

    from tickvault.plans import analytics

    base = os.path.join(data_dir, "sf0.01")
    wh = analytics._wh(spark, base)
    _, valued, figures = analytics._valued(wh)
    expected = {}
    for r in valued.collect():
        if r.unrealized_percent is None:
            continue
        best, worst = expected.get(r.account_id, (None, None))
        key = (r.unrealized_percent, r.symbol)
        if best is None or (-key[0], key[1]) < (-best[0], best[1]):
            best = key
        if worst is None or key < worst:
            worst = key
        expected[r.account_id] = (best, worst)
    got = {r.account_id: (r.best_symbol, r.worst_symbol) for r in figures.collect()}
    for account, (best_symbol, worst_symbol) in got.items():
        best, worst = expected.get(account, (None, None))
        assert best_symbol == (best[1] if best else None)
        assert worst_symbol == (worst[1] if worst else None)
