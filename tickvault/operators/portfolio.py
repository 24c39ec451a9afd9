"""Manual portfolios: valuation at live prices and batches of change requests.

Change requests (create, update, delete of portfolios; add, edit, remove of
holdings) are applied per key in (changed_at, edit_id) order by an ordered
fold, because whether a request is accepted depends on the requests before it.
Each request gets an outcome, and the resulting tables are derived from the
state after each key's last request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.metrics import dbl, symbol_key
from tickvault.operators.fold import KeyFold, ordered_fold

NAME_MAX = 200
DESCRIPTION_MAX = 2000
SYMBOL_MAX = 20


def value_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each holding at its symbol's live price; an unpriced holding keeps its cost and has NULLs for the rest."""
    quotes = prices.select(F.col("symbol").alias("_key"), dbl("price_usd").alias("current_price"))
    rows = holdings.withColumn("_key", symbol_key("coin_symbol")).join(quotes, "_key", "left")
    cost = dbl("quantity") * dbl("average_buy_price")
    value = dbl("quantity") * F.col("current_price")
    return rows.select(
        F.col("id").alias("holding_id"), "portfolio_id", "coin_symbol",
        cost.alias("cost_basis"), "current_price", value.alias("current_value"),
        (value - cost).alias("profit"),
        (F.try_divide(value - cost, cost) * 100.0).alias("profit_percent"),
    )


def portfolio_totals(portfolios: DataFrame, valued: DataFrame) -> DataFrame:
    """Value, cost and profit per portfolio over priced holdings only; empty portfolios give zeros."""
    priced = F.col("current_price").isNotNull()
    sums = valued.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("holding_count"),
        F.sum(F.when(priced, F.col("current_value"))).alias("total_value"),
        F.sum(F.when(priced, F.col("cost_basis"))).alias("total_cost"),
        F.sum(F.when(priced, F.col("profit"))).alias("total_profit"),
    )
    joined = portfolios.select(F.col("id").alias("portfolio_id"), "name").join(sums, "portfolio_id", "left")
    cost = F.coalesce("total_cost", F.lit(0.0))
    profit = F.coalesce("total_profit", F.lit(0.0))
    return joined.select(
        "portfolio_id", "name",
        F.coalesce("holding_count", F.lit(0)).cast("bigint").alias("holding_count"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
        cost.alias("total_cost"), profit.alias("total_profit"),
        (F.try_divide(profit, cost) * 100.0).alias("profit_percent"),
    )


# ------------------------------------------------------------ portfolio edits

PORTFOLIO_RESULT_SCHEMA = (
    "edit_id bigint, portfolio_id bigint, outcome string, reason string, seq bigint, exists_after boolean, "
    "name_after string, description_after string, deleted boolean"
)


def _clean_text(value):
    return value.strip() if isinstance(value, str) else None


class PortfolioFold(KeyFold):
    """Existence, name and description of one portfolio id across its edits."""

    def __init__(self, first: dict):
        self.exists = bool(first.get("_exists"))
        self.name = first.get("_name")
        self.description = first.get("_description")
        self.seq = 0

    def step(self, row: dict) -> dict:
        self.seq += 1
        op = (row.get("op") or "").strip().lower()
        reason = None
        deleted = False
        name = _clean_text(row.get("name"))
        description = _clean_text(row.get("description"))
        if description == "":
            description = None
        if op in ("insert", "update"):
            if not name or len(name) > NAME_MAX:
                reason = "invalid_name"
            elif description is not None and len(description) > DESCRIPTION_MAX:
                reason = "invalid_description"
            elif op == "insert" and self.exists:
                reason = "duplicate_id"
            elif op == "update" and not self.exists:
                reason = "unknown_portfolio"
            if reason is None:
                self.exists, self.name, self.description = True, name, description
        elif op == "delete":
            if not self.exists:
                reason = "unknown_portfolio"
            else:
                self.exists, self.name, self.description, deleted = False, None, None, True
        else:
            reason = "invalid_operation"
        return {
            "edit_id": int(row["edit_id"]), "portfolio_id": int(row["portfolio_id"]),
            "outcome": "applied" if reason is None else "rejected", "reason": reason, "seq": self.seq,
            "exists_after": self.exists, "name_after": self.name, "description_after": self.description,
            "deleted": deleted,
        }


def portfolio_change_log(portfolios: DataFrame, portfolio_edits: DataFrame) -> DataFrame:
    """Every portfolio edit with its outcome and the portfolio's state after it."""
    edits = portfolio_edits.filter(F.col("entity") == "portfolio")
    current = portfolios.select(
        F.col("id").alias("portfolio_id"), F.lit(True).alias("_exists"),
        F.col("name").alias("_name"), F.col("description").alias("_description"))
    rows = edits.join(current, "portfolio_id", "left").select(
        "edit_id", "portfolio_id", "changed_at", "op", "name", "description", "_exists", "_name", "_description")
    return ordered_fold(rows, ["portfolio_id"], ["changed_at", "edit_id"], PortfolioFold, PORTFOLIO_RESULT_SCHEMA)


def apply_portfolio_changes(log: DataFrame) -> DataFrame:
    return log.select("edit_id", "portfolio_id", "outcome", "reason")


def resulting_portfolios(portfolios: DataFrame, portfolio_edits: DataFrame, log: DataFrame) -> DataFrame:
    """The portfolio table after all edits: untouched rows as stored, edited ids in their final state."""
    last = log.groupBy("portfolio_id").agg(
        F.max_by("exists_after", "seq").alias("_exists"), F.max_by("name_after", "seq").alias("_name"),
        F.max_by("description_after", "seq").alias("_description"),
        F.max_by("edit_id", "seq").alias("_last_edit"))
    applied_times = log.filter(F.col("outcome") == "applied").join(
        portfolio_edits.select("edit_id", "changed_at"), "edit_id").groupBy("portfolio_id").agg(
        F.max("changed_at").alias("_changed_at"))
    untouched = portfolios.join(last, portfolios["id"] == last["portfolio_id"], "left_anti")
    edited = (
        last.filter(F.col("_exists")).join(applied_times, "portfolio_id", "left")
        .join(portfolios.select(F.col("id").alias("portfolio_id"), "created_at", "updated_at"), "portfolio_id", "left")
        .select(
            F.col("portfolio_id").alias("id"), F.col("_name").alias("name"), F.col("_description").alias("description"),
            F.coalesce("created_at", "_changed_at").alias("created_at"),
            F.coalesce("_changed_at", "updated_at").alias("updated_at"))
    )
    return untouched.select("id", "name", "description", "created_at", "updated_at").unionByName(edited)


# -------------------------------------------------------------- holding edits

HOLDING_RESULT_SCHEMA = (
    "edit_id bigint, portfolio_id bigint, coin_symbol string, outcome string, reason string, seq bigint, "
    "exists_after boolean, quantity_after decimal(30,8), price_after decimal(20,8), action string"
)


class HoldingFold(KeyFold):
    """One (portfolio, symbol) holding across its edits."""

    def __init__(self, first: dict):
        self.exists = bool(first.get("_held"))
        self.quantity = first.get("_quantity")
        self.price = first.get("_price")
        self.seq = 0

    def step(self, row: dict) -> dict:
        self.seq += 1
        op = (row.get("op") or "").strip().lower()
        symbol = row.get("symbol")
        quantity = row.get("quantity")
        price = row.get("average_buy_price")
        valid = (
            symbol is not None and 1 <= len(symbol) <= SYMBOL_MAX
            and quantity is not None and quantity > 0 and price is not None and price >= 0
        )
        reason = None
        action = None
        if op == "insert":
            if not valid:
                reason = "invalid_values"
            elif not row.get("_portfolio_exists"):
                reason = "unknown_portfolio"
            elif not row.get("_has_quote"):
                reason = "no_live_quote"
            elif self.exists:
                reason = "duplicate_symbol"
            else:
                self.exists, self.quantity, self.price, action = True, quantity, price, "insert"
        elif op == "update":
            if not valid:
                reason = "invalid_values"
            elif not self.exists:
                reason = "holding_not_found"
            else:
                self.quantity, self.price, action = quantity, price, "update"
        elif op == "delete":
            if not self.exists:
                reason = "holding_not_found"
            else:
                self.exists, self.quantity, self.price, action = False, None, None, "delete"
        else:
            reason = "invalid_operation"
        return {
            "edit_id": int(row["edit_id"]), "portfolio_id": int(row["portfolio_id"]), "coin_symbol": symbol,
            "outcome": "applied" if reason is None else "rejected", "reason": reason, "seq": self.seq,
            "exists_after": self.exists, "quantity_after": self.quantity if self.exists else None,
            "price_after": self.price if self.exists else None, "action": action,
        }


def surviving_holdings(portfolio_holdings: DataFrame, portfolio_log: DataFrame) -> DataFrame:
    """Stored holdings minus those of portfolios deleted by an applied edit (the delete cascades)."""
    deleted = portfolio_log.filter(F.col("deleted")).select("portfolio_id").distinct()
    return portfolio_holdings.join(deleted, "portfolio_id", "left_anti")


def holding_change_log(
    portfolio_holdings: DataFrame, portfolio_edits: DataFrame, final_portfolios: DataFrame,
    portfolio_log: DataFrame, prices: DataFrame,
) -> DataFrame:
    """Every holding edit with its outcome and the holding's state after it.

    Holding edits run after all portfolio edits, so the portfolio check uses
    the final portfolio table.
    """
    edits = portfolio_edits.filter(F.col("entity") == "holding").withColumn("symbol", symbol_key("coin_symbol"))
    ids = final_portfolios.select(F.col("id").alias("portfolio_id"), F.lit(True).alias("_portfolio_exists"))
    quotes = prices.select("symbol", F.lit(True).alias("_has_quote"))
    held = surviving_holdings(portfolio_holdings, portfolio_log).select(
        "portfolio_id", symbol_key("coin_symbol").alias("symbol"), F.lit(True).alias("_held"),
        F.col("quantity").alias("_quantity"), F.col("average_buy_price").alias("_price"))
    rows = (
        edits.join(ids, "portfolio_id", "left").join(quotes, "symbol", "left")
        .join(held, ["portfolio_id", "symbol"], "left")
        .select("edit_id", "portfolio_id", "symbol", "changed_at", "op", "quantity", "average_buy_price",
                "_portfolio_exists", "_has_quote", "_held", "_quantity", "_price")
    )
    return ordered_fold(rows, ["portfolio_id", "symbol"], ["changed_at", "edit_id"], HoldingFold, HOLDING_RESULT_SCHEMA)


def apply_holding_changes(log: DataFrame) -> DataFrame:
    return log.select("edit_id", "portfolio_id", "coin_symbol", "outcome", "reason")


def resulting_holdings(
    portfolio_holdings: DataFrame, portfolio_edits: DataFrame, portfolio_log: DataFrame, holding_log: DataFrame
) -> DataFrame:
    """The holdings table after all edits. New holdings take ids above the stored maximum, offset by edit_id."""
    base = surviving_holdings(portfolio_holdings, portfolio_log).withColumn("symbol", symbol_key("coin_symbol"))
    last = holding_log.groupBy("portfolio_id", F.col("coin_symbol").alias("symbol")).agg(
        F.max_by("exists_after", "seq").alias("_exists"), F.max_by("quantity_after", "seq").alias("_quantity"),
        F.max_by("price_after", "seq").alias("_price"))
    firsts = holding_log.filter(F.col("action") == "insert").groupBy(
        "portfolio_id", F.col("coin_symbol").alias("symbol")).agg(F.max("edit_id").alias("_insert_edit"))
    times = holding_log.filter(F.col("outcome") == "applied").join(
        portfolio_edits.select("edit_id", "changed_at"), "edit_id").groupBy(
        "portfolio_id", F.col("coin_symbol").alias("symbol")).agg(F.max("changed_at").alias("_changed_at"))
    untouched = base.join(last, ["portfolio_id", "symbol"], "left_anti").drop("symbol")
    max_id = portfolio_holdings.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id")).scalar()
    edited = (
        last.filter(F.col("_exists")).join(base, ["portfolio_id", "symbol"], "left")
        .join(firsts, ["portfolio_id", "symbol"], "left").join(times, ["portfolio_id", "symbol"], "left")
        .select(
            F.coalesce(F.col("id"), max_id + F.col("_insert_edit")).alias("id"), "portfolio_id",
            F.col("symbol").alias("coin_symbol"), F.col("_quantity").alias("quantity"),
            F.col("_price").alias("average_buy_price"),
            F.coalesce("created_at", "_changed_at").alias("created_at"),
            F.coalesce("_changed_at", "updated_at").alias("updated_at"))
    )
    cols = ["id", "portfolio_id", "coin_symbol", "quantity", "average_buy_price", "created_at", "updated_at"]
    return untouched.select(*cols).unionByName(edited.select(*cols))
