"""Per-account risk and review figures over valued ledger positions.

All figures are grouped aggregates per account joined back to the account
list, so every account gets a row whether or not it holds anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import as_datetime, dbl, symbol_key, ts_lit
from tickvault.functions.scalars import scalar_columns
from tickvault.operators.ledger import trades
from tickvault.operators.ordering import pick_first

# Health levels from best to worst.
HEALTH_LEVELS = ["excellent", "good", "balanced", "concentrated", "high_risk", "very_high_risk"]


def _accounts(paper_accounts: DataFrame) -> DataFrame:
    return paper_accounts.select(F.col("id").alias("account_id"))


def diversification(valued: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """10 x (1 - HHI) rounded half-even, where HHI sums squared shares of priced holdings value; 0 with no value."""
    priced = valued.filter(F.col("current_value").isNotNull())
    total = priced.groupBy("account_id").agg(F.sum("current_value").alias("_total"))
    shares = priced.join(total, "account_id").select(
        "account_id", F.try_divide(F.col("current_value"), F.col("_total")).alias("_share"))
    hhi = shares.groupBy("account_id").agg(F.sum(F.col("_share") * F.col("_share")).alias("_hhi"))
    return _accounts(paper_accounts).join(hhi, "account_id", "left").select(
        "account_id",
        F.when(F.col("_hhi").isNull(), F.lit(0))
        .otherwise(F.bround(F.lit(10.0) * (F.lit(1.0) - F.col("_hhi")), 0)).cast("int").alias("diversification_score"),
    )


def _level_by_allocation(largest):
    x = F.coalesce(largest, F.lit(0.0))
    return (F.when(x < 10, 0).when(x < 20, 1).when(x < 35, 2).when(x < 50, 3).when(x < 70, 4).otherwise(5))


def _level_by_score(score):
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= 9, 0).when(s >= 7, 1).when(s >= 5, 2).when(s >= 3, 3).when(s >= 1, 4).otherwise(5))


def risk_level(valued: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """Concentration from the largest allocation, and health as the worse of two level indexes."""
    per = valued.groupBy("account_id").agg(
        F.max("allocation_percent").alias("largest_allocation"), F.count(F.lit(1)).alias("_n"))
    score = diversification(valued, paper_accounts)
    joined = _accounts(paper_accounts).join(per, "account_id", "left").join(score, "account_id", "left")
    largest = F.col("largest_allocation")
    levels = F.array(*[F.lit(x) for x in HEALTH_LEVELS])
    worse = F.greatest(_level_by_allocation(largest), _level_by_score("diversification_score"))
    return joined.select(
        "account_id", "largest_allocation",
        F.when(largest.isNull(), "unknown").when(largest < 20, "low").when(largest <= 40, "medium")
        .otherwise("high").alias("concentration"),
        F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit("balanced"))
        .otherwise(F.element_at(levels, worse + 1)).alias("health"),
    )


def allocation(valued: DataFrame, figures: DataFrame) -> DataFrame:
    """Priced positions by allocation (ties by symbol), then a CASH row; the first five positions are the top."""
    priced = valued.filter(F.col("current_price").isNotNull())
    w = Window.partitionBy("account_id").orderBy(F.col("allocation_percent").desc_nulls_last(), F.col("symbol").asc())
    ranked = priced.select(
        "account_id", F.row_number().over(w).cast("int").alias("position"), "symbol", "allocation_percent")
    counts = priced.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    cash = figures.join(counts, "account_id", "left").select(
        "account_id",
        (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("CASH").alias("symbol"),
        F.when(F.col("equity") <= 0, F.lit(0.0)).otherwise(F.col("cash") / F.col("equity") * 100.0).alias("allocation_percent"),
    )
    return ranked.withColumn("is_top", F.col("position") <= 5).unionByName(cash.withColumn("is_top", F.lit(False)))


def _pick_symbol(column: str, highest: bool, name: str):
    """Aggregate: the symbol with the highest (or lowest) non-NULL ``column``, ties by symbol."""
    c = F.col(column)
    return pick_first(F.col("symbol"), [-c if highest else c, F.col("symbol")], c.isNotNull()).alias(name)


def position_extremes(valued: DataFrame, figures: DataFrame) -> DataFrame:
    """Position count (unpriced included), cash share, largest and smallest allocation, top winner and loser."""
    # All four picks in one aggregate per account.
    picks = valued.groupBy("account_id").agg(
        _pick_symbol("allocation_percent", True, "largest_symbol"),
        _pick_symbol("allocation_percent", False, "smallest_symbol"),
        _pick_symbol("unrealized_percent", True, "top_winner"),
        _pick_symbol("unrealized_percent", False, "top_loser"),
    )
    out = figures.select(
        "account_id", "position_count",
        F.when(F.col("equity") <= 0, F.lit(None).cast("double"))
        .otherwise(F.col("cash") / F.col("equity") * 100.0).alias("cash_percent"),
    )
    out = out.join(picks, "account_id", "left")
    return out.select("account_id", "position_count", "cash_percent", "largest_symbol", "smallest_symbol",
                      "top_winner", "top_loser")


def _round_tenth(x):
    """Half-up to 0.1."""
    return F.floor(x * 10.0 + 0.5) / 10.0


def health_score(valued: DataFrame, figures: DataFrame) -> DataFrame:
    """A 0-100 score from five factors: breadth, concentration, cash share, share in profit and count."""
    per = valued.groupBy("account_id").agg(
        F.max("allocation_percent").alias("_largest"),
        F.count_if(F.col("unrealized_profit") > 0).alias("_winners"),
    )
    j = figures.join(per, "account_id", "left")
    n = F.col("position_count").cast("double")
    cash_share = F.when(F.col("equity") <= 0, F.lit(100.0)).otherwise(F.col("cash") / F.col("equity") * 100.0)
    outside = F.when(cash_share < 10, F.lit(10.0) - cash_share).when(cash_share > 40, cash_share - 40.0).otherwise(0.0)
    f_count = _round_tenth(F.lit(25.0) * F.least(n / 5.0, F.lit(1.0)))
    f_conc = _round_tenth(F.lit(25.0) * (F.lit(1.0) - F.coalesce(F.col("_largest"), F.lit(0.0)) / 100.0))
    f_cash = _round_tenth(F.greatest(F.lit(0.0), F.lit(20.0) - F.lit(0.5) * outside))
    f_profit = _round_tenth(F.when(n == 0, F.lit(0.0)).otherwise(F.lit(20.0) * F.coalesce(F.col("_winners"), F.lit(0)) / n))
    f_breadth = _round_tenth(F.lit(10.0) * F.least(n, F.lit(5.0)) / 5.0)
    scored = j.select(
        "account_id", f_count.alias("f_count"), f_conc.alias("f_concentration"), f_cash.alias("f_cash"),
        f_profit.alias("f_profit"), f_breadth.alias("f_breadth"),
    )
    total = F.col("f_count") + F.col("f_concentration") + F.col("f_cash") + F.col("f_profit") + F.col("f_breadth")
    return scored.withColumn(
        "score", F.least(F.lit(100), F.greatest(F.lit(0), F.floor(total + 0.5).cast("int"))).cast("int"))


def account_milestones(ledger: DataFrame, valued: DataFrame, figures: DataFrame, trade_orders: DataFrame, as_of) -> DataFrame:
    """Six achievement flags per account from its trades and positions."""
    done = trades(ledger)
    per_trades = done.groupBy("account_id").agg(F.count(F.lit(1)).alias("_trades"))
    cutoff = ts_lit(as_datetime(as_of)) - F.expr("INTERVAL 7 DAYS")
    old_buys = (
        done.filter(F.col("side") == "BUY").select("order_id", "account_id", "symbol")
        .join(trade_orders.select("order_id", "placed_at"), "order_id")
        .filter(F.col("placed_at") <= cutoff).select("account_id", "symbol").distinct()
    )
    patient = valued.select("account_id", "symbol").join(old_buys, ["account_id", "symbol"], "left_semi") \
        .select("account_id").distinct().withColumn("_patient", F.lit(True))
    per_pos = valued.groupBy("account_id").agg(F.max("allocation_percent").alias("_largest"))
    j = (figures.join(per_trades, "account_id", "left").join(patient, "account_id", "left")
         .join(per_pos, "account_id", "left"))
    n_trades = F.coalesce("_trades", F.lit(0))
    return j.select(
        "account_id",
        (n_trades >= 1).alias("first_trade"),
        (n_trades >= 5).alias("five_trades"),
        (F.col("position_count") >= 3).alias("three_positions"),
        F.coalesce("_patient", F.lit(False)).alias("patient_holder"),
        ((F.col("realized_profit") + F.col("unrealized_profit")) > 0).alias("in_profit"),
        ((F.col("position_count") > 0) & (F.coalesce("_largest", F.lit(0.0)) <= 50)).alias("diversified"),
    )


def account_review(valued: DataFrame, figures: DataFrame, paper_accounts: DataFrame) -> DataFrame:
    """The review figures per account: equity and return, diversification, concentration, health and score."""
    div = diversification(valued, paper_accounts)
    risk = risk_level(valued, paper_accounts).select("account_id", "concentration", "health")
    score = health_score(valued, figures).select("account_id", F.col("score").alias("health_score"))
    return (
        figures.select("account_id", "equity", "return_percent", "position_count")
        .join(div, "account_id", "left").join(risk, "account_id", "left").join(score, "account_id", "left")
        .select("account_id", "equity", "return_percent", "diversification_score", "concentration", "health",
                "health_score", "position_count")
    )


__all__ = [
    "diversification", "risk_level", "allocation", "position_extremes", "health_score", "account_milestones",
    "account_review",
]


# ------------------------------------------------------------------ portfolios

def portfolio_risk(portfolios: DataFrame, portfolio_holdings: DataFrame, prices: DataFrame, observations: DataFrame) -> DataFrame:
    """How much each portfolio could lose in a day, had its present holdings gone through every past day.

    A holding gains or loses by its coin's change since the coin's newest earlier price. The
    loss that one day in twenty exceeds is the value at risk; the expected shortfall is the
    mean of the losses up to it. Holdings without a live price or without any past price are
    counted apart. ``observations`` hold one price per coin and date.
    """
    live = prices.select(F.col("symbol").alias("_key"), "coin_id", dbl("price_usd").alias("_price"))
    past = observations.groupBy("coin_id").agg(F.lit(True).alias("_past"))
    held = portfolio_holdings.withColumn("_key", symbol_key("coin_symbol")).join(live, "_key", "left").join(past, "coin_id", "left")
    modelled = F.col("_price").isNotNull() & F.coalesce("_past", F.lit(False))
    value = dbl("quantity") * F.col("_price")
    sums = held.groupBy("portfolio_id").agg(F.sum(F.when(modelled, value)).alias("_value"), F.count_if(~modelled).alias("_unmodelled"))

    # A price changes a day only where the coin has an observation; all other days are 0.
    before = F.lag("price_usd").over(Window.partitionBy("coin_id").orderBy("snapshot_date"))
    moves = observations.select("coin_id", "snapshot_date", "price_usd", before.alias("_before")).where("_before <> 0 and _before <> price_usd")
    change = F.try_divide(dbl("price_usd"), dbl("_before")) - 1.0
    gains = held.where(modelled).groupBy("portfolio_id", "coin_id").agg(F.sum(value).alias("_held")).join(
        moves.select("coin_id", "snapshot_date", change.alias("_change")), "coin_id").groupBy("portfolio_id", "snapshot_date").agg(
        F.sum(F.col("_held") * F.col("_change")).alias("_gain"))
    first, last = scalar_columns(observations.agg(F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")))
    days = sums.where("_value is not null").select("portfolio_id", first, last).where("_last > _first").select(
        "portfolio_id", F.explode(F.sequence(F.date_add("_first", 1), "_last")).alias("snapshot_date"))
    losses = days.join(gains, ["portfolio_id", "snapshot_date"], "left").withColumn("loss", -F.coalesce("_gain", F.lit(0.0)))
    own = Window.partitionBy("portfolio_id")
    ranked = losses.withColumn("_rank", F.row_number().over(own.orderBy(F.desc("loss"), "snapshot_date"))).withColumn(
        "_least", F.floor(F.count(F.lit(1)).over(own) / 20) + 1)
    worst = ranked.where("_rank <= _least").groupBy("portfolio_id").agg(
        F.min("loss").alias("value_at_risk"), F.avg("loss").alias("expected_shortfall"), F.max("loss").alias("worst_loss"),
        F.min_by("snapshot_date", "_rank").alias("worst_date"))
    return portfolios.select(F.col("id").alias("portfolio_id")).join(sums, "portfolio_id", "left").join(worst, "portfolio_id", "left").select(
        "portfolio_id", F.coalesce("_value", F.lit(0.0)).alias("portfolio_value"), "value_at_risk", "expected_shortfall", "worst_loss", "worst_date",
        F.coalesce("_unmodelled", F.lit(0)).alias("unmodelled_holdings"))
