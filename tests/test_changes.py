"""Every outcome of portfolio and holding change requests, in the order in which the rules apply."""

import datetime as dt
from decimal import Decimal

from tickvault.operators import portfolio as PF
from tickvault.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def edits(spark, rows):
    """Made-up requests, one a minute: (entity, op, portfolio, name, description, symbol, quantity, price)."""
    def number(value):
        return None if value is None else Decimal(str(value))

    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), e, op, p, n, d, s, number(q), number(c)) for i, (e, op, p, n, d, s, q, c) in enumerate(rows, 1)],
        SCHEMAS["portfolio_edits"])


def portfolio(op, number, name=None, description=None):
    return "portfolio", op, number, name, description, None, None, None


def holding(op, number, symbol, quantity=1, price=1):
    return "holding", op, number, None, None, symbol, quantity, price


def test_portfolio_outcomes(spark):
    stored = spark.createDataFrame([(1, "One", "old", T0, T0), (2, "Two", None, T0, T0)], SCHEMAS["portfolios"])
    requests = edits(spark, [
        portfolio("insert", 1, " \t"), portfolio("insert", 1, "x" * 201), portfolio("insert", 1, "x", "y" * 2001), portfolio("insert", 1, "x"),
        portfolio("update", 9, "x"), portfolio("delete", 9), portfolio("update", 1, "  New\t", "  "), portfolio("insert", 3, "x" * 200, "y" * 2000),
        portfolio("delete", 2), portfolio("update", 2, "gone"), portfolio("insert", 2, "Again"), portfolio("update", 3, "", "z" * 3000)])
    log = PF.portfolio_change_log(stored, requests)
    assert [r.reason for r in log.orderBy("edit_id").collect()] == [
        "invalid_name", "invalid_name", "invalid_description", "duplicate_id", "unknown_portfolio", "unknown_portfolio", None, None,
        None, "unknown_portfolio", None, "invalid_name"]
    assert all((r.outcome == "applied") == (r.reason is None) for r in log.collect())
    after = {r.id: (r.name, r.description) for r in PF.resulting_portfolios(stored, requests, log).collect()}
    assert after == {1: ("New", None), 2: ("Again", None), 3: ("x" * 200, "y" * 2000)}


def test_holding_outcomes(spark):
    portfolios = spark.createDataFrame([(1, "One", None, T0, T0), (2, "Two", None, T0, T0)], SCHEMAS["portfolios"])
    stored = spark.createDataFrame([(5, 1, "OLD", Decimal(3), Decimal(2), T0, T0), (6, 2, "OLD", Decimal(3), Decimal(2), T0, T0)], SCHEMAS["portfolio_holdings"])
    prices = spark.createDataFrame([("BTC",), ("OLD",)], "symbol string")
    requests = edits(spark, [
        portfolio("delete", 2),  # takes its holding along
        holding("insert", 9, "zzz", 0), holding("insert", 9, "zzz", 1, -1), holding("insert", 1, " " * 3), holding("insert", 1, "x" * 21),
        holding("insert", 9, "zzz"), holding("insert", 1, "zzz"), holding("insert", 1, " btc "), holding("insert", 1, "BTC"),
        holding("update", 1, "btc", None), holding("update", 1, "zzz"), holding("update", 1, "old", 7, 0), holding("delete", 1, "zzz", None, None),
        holding("update", 2, "old"), holding("delete", 1, "Btc", None, None), holding("insert", 1, "btc", 4, 5)])
    plog = PF.portfolio_change_log(portfolios, requests)
    log = PF.holding_change_log(stored, requests, PF.resulting_portfolios(portfolios, requests, plog), plog, prices)
    assert [r.reason for r in log.orderBy("edit_id").collect()] == [
        "invalid_values", "invalid_values", "invalid_values", "invalid_values", "unknown_portfolio", "no_live_quote", None, "duplicate_symbol",
        "invalid_values", "holding_not_found", None, "holding_not_found", "holding_not_found", None, None]
    after = {(r.portfolio_id, r.coin_symbol): (float(r.quantity), float(r.average_buy_price)) for r in PF.resulting_holdings(stored, requests, plog, log).collect()}
    assert after == {(1, "OLD"): (7, 0), (1, "BTC"): (4, 5)}
