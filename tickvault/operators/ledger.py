"""Trade-ledger bookkeeping for many paper-trading accounts at once.

1. ``price_orders``: each order takes its symbol's price from the newest
   snapshot run started at or before it (an as-of join). Run intervals are
   cut into days, so the join is an equi-join on the day plus a range check.
2. ``settle_orders``: per account, in time order, orders are accepted or
   rejected against running cash and positions (an ordered fold).
3. Positions, realized profit, trade history, valued positions and account
   summaries are aggregates over the settled ledger.

Money stays exact: totals and profits are Python ``Decimal`` values rounded
half-up to cents inside the fold, and products of quantity and price are
computed exactly before rounding.
"""

from __future__ import annotations

import decimal
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import dbl, symbol_key, utc_date
from tickvault.operators.fold import KeyFold, ordered_fold
from tickvault.operators.ordering import pick_first
from tickvault.sources.tables import JOB_TABLES

CENT = Decimal("0.01")
DEFAULT_INITIAL_CASH = Decimal("100000.00")
_EXACT = decimal.Context(prec=100, rounding=ROUND_HALF_UP)


def money(value: Decimal) -> Decimal:
    """Round half-up to cents."""
    return value.quantize(CENT, rounding=ROUND_HALF_UP, context=_EXACT)


def _cents_of_product(quantity: pd.Series, price: pd.Series) -> pd.Series:
    """quantity x price rounded half-up to cents, computed exactly.

    Spark's decimal multiply of these widths keeps only 6 decimals, which can
    round 0.00499996 up to a half cent; the exact product cannot.
    """
    out = []
    for q, p in zip(quantity, price):
        if q is None or p is None or (isinstance(q, float) and q != q) or (isinstance(p, float) and p != p):
            out.append(None)
        else:
            out.append(money(_EXACT.multiply(Decimal(q), Decimal(p))))
    return pd.Series(out, dtype=object)


_CENTS_UDF = None


def cents_of_product(quantity, price):
    """Column of exact quantity x price in cents (an Arrow-batched pandas UDF)."""
    global _CENTS_UDF
    if _CENTS_UDF is None:
        _CENTS_UDF = F.pandas_udf(_cents_of_product, "decimal(20,2)")
    return _CENTS_UDF(quantity, price)


# ------------------------------------------------------------------ pricing

def staged_runs(staged_quotes: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Runs that staged quotes, with their start time and the start of the next such run."""
    runs = staged_quotes.select("run_id").distinct().join(
        pipeline_runs.select("run_id", "started_at"), "run_id", "inner")
    # One row per scheduled run: the run audit grows with the schedule, not with the data.
    w = Window.orderBy("started_at", "run_id")
    return runs.withColumn("next_started_at", F.lead("started_at").over(w))


def price_orders(trade_orders: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Price every order from the newest staged run started at or before it.

    A symbol missing from that run is unknown (NULL price); older runs are not
    consulted. Coins sharing a symbol resolve to the best rank (NULLs last),
    then the lowest coin_id.
    """
    runs = staged_runs(staged_quotes, pipeline_runs)
    last_order_day = trade_orders.agg(F.max(utc_date("placed_at")).alias("_last_day")).scalar()
    # Each run interval [started_at, next_started_at) is listed once per UTC day it touches.
    by_day = runs.select(
        "run_id", "started_at", "next_started_at",
        F.explode(F.sequence(
            utc_date("started_at"),
            F.greatest(utc_date("started_at"),
                       F.coalesce(utc_date("next_started_at"), last_order_day)),
        )).alias("_day"),
    )
    orders = trade_orders.select(
        "order_id", "account_id", "side", "quantity", "placed_at",
        symbol_key("coin_symbol").alias("symbol"), utc_date("placed_at").alias("_day"),
    )
    matched = orders.join(
        by_day,
        (orders["_day"] == by_day["_day"])
        & (orders["placed_at"] >= by_day["started_at"])
        & (by_day["next_started_at"].isNull() | (orders["placed_at"] < by_day["next_started_at"])),
        "left",
    ).select(orders["*"], by_day["run_id"])

    # Only runs that price an order are ranked.
    quotes = staged_quotes.join(matched.select("run_id").distinct(), "run_id", "left_semi").select(
        "run_id", symbol_key("symbol").alias("symbol"), "coin_id", "staging_id", "market_cap_rank",
        F.col("current_price").alias("price"))
    w = Window.partitionBy("run_id", "symbol").orderBy(
        F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc(), F.col("staging_id").asc())
    best = quotes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("run_id", "symbol", "price")
    priced = matched.join(best, ["run_id", "symbol"], "left")
    return priced.withColumn("total_value", cents_of_product(F.col("quantity"), F.col("price")))


PRICE_ORDER_COLUMNS = ["order_id", "run_id", "symbol", "price", "total_value"]


# ------------------------------------------------------------------ settling

LEDGER_SCHEMA = JOB_TABLES["order_outcomes"]


class AccountFold(KeyFold):
    """Cash and positions of one account, replayed order by order."""

    def __init__(self, first_row: dict):
        initial = first_row.get("initial_cash")
        self.cash = Decimal(initial) if initial is not None else DEFAULT_INITIAL_CASH
        self.positions: dict[str, tuple[Decimal, Decimal]] = {}
        self.seq = 0

    def resume(self, row: dict) -> None:
        """Go on from a stored state instead of the initial cash."""
        self.cash, self.seq = row["cash"], int(row["orders"])
        self.positions = {s: (Decimal(p["quantity"]), Decimal(p["cost"])) for s, p in json.loads(row["positions"]).items()}

    def step(self, row: dict) -> dict | None:
        if row["positions"] is not None:
            return self.resume(row)
        self.seq += 1
        symbol = row["symbol"]
        side = (row["side"] or "").strip().upper()
        quantity = row["quantity"]
        price = row["price"]
        total = row["total_value"]
        held, avg = self.positions.get(symbol, (Decimal(0), Decimal(0)))
        reason = None
        if quantity is None or quantity <= 0:
            reason = "invalid_quantity"
        elif price is None:
            reason = "unknown_symbol"
        elif side == "BUY" and total > self.cash:
            reason = "insufficient_cash"
        elif side == "SELL" and quantity > held:
            reason = "insufficient_holdings"
        elif side not in ("BUY", "SELL"):
            reason = "invalid_side"
        realized = None
        if reason is None:
            if side == "BUY":
                self.cash = money(self.cash - total)
                new_held = held + quantity
                avg = _EXACT.divide(_EXACT.add(_EXACT.multiply(held, avg), _EXACT.multiply(quantity, Decimal(price))), new_held)
                held = new_held
            else:
                self.cash = money(self.cash + total)
                realized = money(_EXACT.multiply(_EXACT.subtract(Decimal(price), avg), quantity))
                held = held - quantity
            if held > 0:
                self.positions[symbol] = (held, avg)
            else:
                self.positions.pop(symbol, None)
                avg = Decimal(0)
        return {
            "order_id": int(row["order_id"]), "account_id": int(row["account_id"]), "seq": self.seq,
            "symbol": symbol, "side": side, "status": "accepted" if reason is None else "rejected",
            "reason": reason, "price": price, "quantity": quantity, "total_value": total,
            "realized_profit": realized, "cash_after": self.cash,
            "held_after": held if reason is None else None,
            "average_cost_after": float(avg) if reason is None and held > 0 else None,
            "exact_cost_after": str(avg) if reason is None and held > 0 else None, "placed_at": row["placed_at"],
        }


ORDER_COLUMNS = ["account_id", "order_id", "placed_at", "symbol", "side", "quantity", "price", "total_value"]


def settle_ledger(priced_orders: DataFrame, paper_accounts: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """The settled ledger: one row per order with its outcome and the state after it.

    Accounts in ``states`` go on from there; all others start from their initial cash.
    """
    accounts = paper_accounts.select(F.col("id").alias("account_id"), "initial_cash")
    rows = priced_orders.join(accounts, "account_id", "left").select(*ORDER_COLUMNS, "initial_cash", F.lit(None).cast("string").alias("positions"))
    if states is not None:
        # A state sorts before its account's orders, since it has no time of its own.
        positions = F.to_json(F.transform_values("positions", lambda _, p: F.struct(p["quantity"].cast("string").alias("quantity"), p["cost"].alias("cost"))))
        rows = rows.unionByName(states.select(
            "account_id", F.lit(-1).cast("bigint").alias("order_id"), "cash", "orders", positions.alias("positions")), allowMissingColumns=True)
    return ordered_fold(rows, ["account_id"], ["placed_at", "order_id"], AccountFold, LEDGER_SCHEMA)


def settle_new_orders(orders: DataFrame, ledger: DataFrame, states: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """Ledger rows that priced ``orders`` add to or change in a settled ``ledger``.

    Orders settled before are left out. An account goes on from its stored state. Only
    an account with an order placed before its last settled one is replayed from its start,
    with the prices its earlier orders were settled at.
    """
    touched = ledger.join(orders.select("account_id").distinct(), "account_id", "left_semi")
    new = orders.dropDuplicates(["order_id"]).join(touched.select("order_id"), "order_id", "left_anti").select(*ORDER_COLUMNS)
    first = new.groupBy("account_id").agg(F.min(F.struct("placed_at", "order_id")).alias("_first"))
    known = states.join(first, "account_id").withColumn(
        "_late", F.col("_first") < F.struct(F.col("last_placed_at").alias("placed_at"), F.col("last_order_id").alias("order_id")))
    replayed = touched.join(known.where("_late").select("account_id"), "account_id", "left_semi").select(*ORDER_COLUMNS)
    return settle_ledger(new.unionByName(replayed), paper_accounts, known.where("not _late"))


def account_states(settled: DataFrame, states: DataFrame) -> DataFrame:
    """The state of each account in ``settled``, new ledger rows that follow on ``states`` or replay the account."""
    last = settled.groupBy("account_id").agg(
        F.max_by("cash_after", "seq").alias("cash"), F.max("seq").alias("orders"), F.min("seq").alias("_from"),
        F.count_if(F.col("status") == "accepted").alias("_accepted"), F.coalesce(F.sum("realized_profit"), F.lit(0)).alias("_profit"),
        F.max_by("placed_at", "seq").alias("last_placed_at"), F.max_by("order_id", "seq").alias("last_order_id"))
    # A replayed account starts again at its first order; nothing of its old state counts.
    before = states.join(last.where("_from > 1").select("account_id"), "account_id", "left_semi")
    moved = trades(settled).groupBy("account_id", "symbol").agg(
        F.max_by(F.struct(F.col("held_after").alias("quantity"), F.col("exact_cost_after").alias("cost")), "seq").alias("position"))
    kept = before.select("account_id", F.explode("positions").alias("symbol", "position")).join(moved, ["account_id", "symbol"], "left_anti")
    held = moved.unionByName(kept).where("position.quantity > 0").groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "position"))).alias("_held"))
    old = before.select("account_id", F.col("accepted_orders").alias("_old_accepted"), F.col("realized_profit").alias("_old_profit"))
    none = F.from_json(F.lit("{}"), "map<string,struct<quantity:decimal(30,8),cost:string>>")
    return last.join(held, "account_id", "left").join(old, "account_id", "left").select(
        "account_id", "cash", "orders", (F.col("_accepted") + F.coalesce("_old_accepted", F.lit(0))).alias("accepted_orders"),
        (F.col("_profit") + F.coalesce("_old_profit", F.lit(0))).cast("decimal(20,2)").alias("realized_profit"),
        F.coalesce("_held", none).alias("positions"), "last_placed_at", "last_order_id")


def account_balances(states: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """Cash, order counts, realized profit and holdings of every account; one without orders has its initial cash."""
    accounts = paper_accounts.select(F.col("id").alias("account_id"), "initial_cash").join(states, "account_id", "left")
    rejected = F.col("orders") - F.col("accepted_orders")
    return accounts.select(
        "account_id", F.coalesce("cash", "initial_cash").alias("cash"), F.coalesce("accepted_orders", F.lit(0)).alias("accepted_orders"),
        F.coalesce(rejected, F.lit(0)).alias("rejected_orders"),
        F.coalesce("realized_profit", F.lit(0)).cast("decimal(20,2)").alias("realized_profit"),
        F.coalesce(F.transform_values("positions", lambda _, p: p["quantity"]), F.from_json(F.lit("{}"), "map<string,decimal(30,8)>")).alias("holdings"),
        "last_order_id")


SETTLE_COLUMNS = ["order_id", "account_id", "symbol", "side", "status", "reason", "price", "total_value",
                  "realized_profit", "cash_after"]


def settle_orders(ledger: DataFrame) -> DataFrame:
    return ledger.select(*SETTLE_COLUMNS)


def trades(ledger: DataFrame) -> DataFrame:
    """Accepted orders only: the trade ledger."""
    return ledger.filter(F.col("status") == "accepted")


def positions(ledger: DataFrame) -> DataFrame:
    """Open quantity and average cost per (account, symbol) after the last trade of that symbol."""
    last = trades(ledger).groupBy("account_id", "symbol").agg(
        F.max_by("held_after", "seq").alias("quantity"),
        F.max_by("average_cost_after", "seq").alias("average_cost"),
    )
    return last.filter(F.col("quantity") > 0).select(
        "account_id", "symbol", F.col("quantity").cast("decimal(30,8)").alias("quantity"), "average_cost")


def final_cash(ledger: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """Cash per account after its last order; the initial cash when it has none."""
    last = ledger.groupBy("account_id").agg(F.max_by("cash_after", "seq").alias("_cash"))
    accounts = paper_accounts.select(F.col("id").alias("account_id"), "initial_cash")
    # Orders of an account missing from the account table were settled from the default cash.
    initial = F.coalesce("initial_cash", F.lit(DEFAULT_INITIAL_CASH).cast("decimal(20,2)"))
    return accounts.join(last, "account_id", "full").select(
        "account_id", initial.alias("initial_cash"), F.coalesce("_cash", initial).alias("cash"))


def realized_pnl(ledger: DataFrame) -> DataFrame:
    """Realized profit (sum of per-sell cents) and sell count per account with at least one trade."""
    return trades(ledger).groupBy("account_id").agg(
        F.coalesce(F.sum("realized_profit"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("realized_profit"),
        F.count_if(F.col("side") == "SELL").alias("sell_count"),
    )


def trade_history(ledger: DataFrame, limit: int = 20) -> DataFrame:
    """Each account's newest ``limit`` trades, newest first.

    The row-number filter becomes a per-partition group limit before the
    shuffle, so a very active account sends only its newest rows.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("seq").desc())
    ranked = trades(ledger).withColumn("recency", F.row_number().over(w))
    return ranked.filter(F.col("recency") <= limit).select(
        "account_id", F.col("recency").cast("int").alias("recency"), "order_id", "symbol", "side", "total_value")


def value_positions(ledger: DataFrame, paper_accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions at live prices, with each one's share of the account's equity (cash plus priced value)."""
    pos = positions(ledger)
    quotes = prices.select("symbol", dbl("price_usd").alias("current_price"))
    valued = pos.join(quotes, "symbol", "left").select(
        "account_id", "symbol", dbl("quantity").alias("quantity"), "average_cost", "current_price",
        (dbl("quantity") * F.col("average_cost")).alias("cost"),
        (dbl("quantity") * F.col("current_price")).alias("current_value"),
    )
    totals = valued.groupBy("account_id").agg(F.sum("current_value").alias("_holdings"))
    cash = final_cash(ledger, paper_accounts).select("account_id", dbl("cash").alias("_cash"))
    equity = totals.join(cash, "account_id", "left").select(
        "account_id", (F.coalesce("_cash", F.lit(0.0)) + F.coalesce("_holdings", F.lit(0.0))).alias("_equity"))
    out = valued.join(equity, "account_id", "left").select(
        "account_id", "symbol", "quantity", "average_cost", "current_price", "cost", "current_value",
        (F.col("current_value") - F.col("cost")).alias("unrealized_profit"),
        (F.try_divide(F.col("current_value") - F.col("cost"), F.col("cost")) * 100.0).alias("unrealized_percent"),
        (F.try_divide(F.col("current_value"), F.col("_equity")) * 100.0).alias("allocation_percent"),
    )
    return out


def _ranked_symbol(column: str, highest: bool, name: str):
    """Aggregate: the symbol with the highest (or lowest) non-NULL ``column``, ties by symbol."""
    c = F.col(column)
    return pick_first(F.col("symbol"), [-c if highest else c, F.col("symbol")], c.isNotNull()).alias(name)


def account_figures(ledger: DataFrame, paper_accounts: DataFrame, prices: DataFrame,
                    valued: DataFrame | None = None) -> DataFrame:
    """Per account: cash, invested cost, holdings value, equity, profits, return and best and worst symbols.

    ``valued`` (the output of ``value_positions``) can be passed in when it is already computed.
    """
    if valued is None:
        valued = value_positions(ledger, paper_accounts, prices)
    sums = valued.groupBy("account_id").agg(
        F.sum("cost").alias("invested"),
        F.sum("current_value").alias("holdings_value"),
        F.sum(F.when(F.col("current_price").isNotNull(), F.col("unrealized_profit"))).alias("unrealized_profit"),
        F.count(F.lit(1)).alias("position_count"),
        _ranked_symbol("unrealized_percent", True, "best_symbol"),
        _ranked_symbol("unrealized_percent", False, "worst_symbol"),
    )
    realized = realized_pnl(ledger).select("account_id", dbl("realized_profit").alias("realized_profit"))
    cash = final_cash(ledger, paper_accounts).join(
        paper_accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    joined = (
        cash.join(sums, "account_id", "left").join(realized, "account_id", "left")
    )
    holdings = F.coalesce("holdings_value", F.lit(0.0))
    equity = dbl("cash") + holdings
    return joined.select(
        "account_id",
        dbl("cash").alias("cash"),
        F.coalesce("invested", F.lit(0.0)).alias("invested"),
        holdings.alias("holdings_value"),
        equity.alias("equity"),
        F.coalesce("realized_profit", F.lit(0.0)).alias("realized_profit"),
        F.coalesce("unrealized_profit", F.lit(0.0)).alias("unrealized_profit"),
        (F.try_divide(equity - dbl("initial_cash"), dbl("initial_cash")) * 100.0).alias("return_percent"),
        "best_symbol", "worst_symbol",
        F.coalesce("position_count", F.lit(0)).cast("bigint").alias("position_count"),
        dbl("initial_cash").alias("initial_cash"),
    )


ACCOUNT_SUMMARY_COLUMNS = ["account_id", "cash", "invested", "holdings_value", "equity", "realized_profit",
                           "unrealized_profit", "return_percent", "best_symbol", "worst_symbol"]


def account_summary(ledger: DataFrame, paper_accounts: DataFrame, prices: DataFrame) -> DataFrame:
    return account_figures(ledger, paper_accounts, prices).select(*ACCOUNT_SUMMARY_COLUMNS)
