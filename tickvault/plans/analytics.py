"""Ready-made analytics queries: each reads the warehouse tables under a base folder and returns a DataFrame.

These bind the operators to their default request parameters (periods,
thresholds, limits and the ``as_of`` instant). Every function takes
``(spark, base)``; callers that need other parameters call the operators in
``tickvault.operators`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import equity as E
from tickvault.operators import health as H
from tickvault.operators import ledger as L
from tickvault.operators import periods as P
from tickvault.operators import portfolio as PF
from tickvault.operators import risk as R
from tickvault.operators import screener as S
from tickvault.operators import signals as M
from tickvault.operators import trends as T
from tickvault.operators import views as V
from tickvault.session import materialize, ship_package
from tickvault.sources.tables import Warehouse

# Default request parameters.
AS_OF = "2026-03-31T00:00:00Z"
TODAY_AS_OF = "2026-03-30T12:00:00Z"
TODAY_START = "2026-03-30T00:00:00Z"
TODAY_END = "2026-03-31T00:00:00Z"
RANGE_FROM = "2026-03-01"
RANGE_TO = "2026-03-28"
MOVER_DAYS = 7
SUMMARY_DAYS = 30
SEARCH_TERM = " Ka "
# Several searches answered in one plan: a substring, a symbol fragment, a word and a blank (every coin).
SEARCH_TERMS = [" Ka ", "sv", "chain", ""]
PERCENT_THRESHOLD = 5.0
AMOUNT_THRESHOLD = 1.0
RANK_THRESHOLD = 3
TOP_N = 25
HEALTH_TODAY = "2026-03-31"
EQUITY_FROM, EQUITY_TO = "2026-01-01", "2026-03-31"
GAP_TODAY = "2026-04-03"


def _wh(spark: SparkSession, base: str) -> Warehouse:
    ship_package(spark)
    return Warehouse(spark, base)


# ------------------------------------------------------------------ views

def market_history(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.market_history(wh.daily_facts, wh.coin_versions)


def market_intraday(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.market_intraday(wh.intraday_facts, wh.coin_versions)


def latest_snapshot(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.latest_snapshot(wh.daily_facts, wh.coin_versions)


def market_overview(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.market_overview(wh.daily_facts, wh.coin_versions)


def top_market_cap(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.top_market_cap(wh.daily_facts, wh.coin_versions, 10)


def top_volume(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.top_volume(wh.daily_facts, wh.coin_versions, 10)


def _live(wh: Warehouse) -> DataFrame:
    return V.live_market(wh.staged_quotes, wh.coin_versions)


def live_market(spark, base) -> DataFrame:
    return _live(_wh(spark, base))


def live_overview(spark, base) -> DataFrame:
    return V.live_overview(_live(_wh(spark, base)))


def live_top(spark, base) -> DataFrame:
    return V.live_top(_live(_wh(spark, base)), 10)


def symbol_prices(spark, base) -> DataFrame:
    return V.symbol_prices(_live(_wh(spark, base)))


def symbol_status(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.symbol_status(wh.daily_facts, wh.coin_versions, wh.trade_orders, wh.portfolio_holdings)


def coin_history(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.coin_history(wh.daily_facts, wh.coin_versions, RANGE_FROM, RANGE_TO)


def coin_intraday(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.coin_intraday(wh.intraday_facts, wh.coin_versions, TODAY_START)


def coin_search(spark, base) -> DataFrame:
    return V.coin_search(_live(_wh(spark, base)), SEARCH_TERM)


def coin_search_terms(spark, base) -> DataFrame:
    return V.coin_search_terms(_live(_wh(spark, base)), SEARCH_TERMS)


def daily_close_history(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return V.daily_close_history(wh.daily_facts, wh.coin_versions)


# ------------------------------------------------------- periods and leaders

def history_summary(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.history_summary(wh.daily_facts, wh.coin_versions, AS_OF, SUMMARY_DAYS)


def intraday_summary(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.intraday_summary(wh.intraday_facts, wh.coin_versions, TODAY_START, TODAY_END)


def _daily_movers(wh: Warehouse) -> DataFrame:
    return P.daily_movers(wh.daily_facts, wh.coin_versions, AS_OF, MOVER_DAYS)


def daily_movers(spark, base) -> DataFrame:
    return _daily_movers(_wh(spark, base))


def intraday_movers(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.intraday_movers(wh.intraday_facts, wh.coin_versions, wh.daily_facts, TODAY_START, TODAY_AS_OF)


def leaderboard(spark, base) -> DataFrame:
    return P.leaderboard(_daily_movers(_wh(spark, base)), 5)


def leader_highlights(spark, base) -> DataFrame:
    return P.leader_highlights(_daily_movers(_wh(spark, base)))


def leaders_summary(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.leaders_summary(wh.daily_facts, wh.coin_versions, wh.pipeline_runs, wh.intraday_facts,
                             TODAY_START, TODAY_AS_OF)


def leaders_coverage(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.leaders_coverage(wh.daily_facts, wh.coin_versions, wh.intraday_facts, AS_OF, MOVER_DAYS,
                              TODAY_START, TODAY_AS_OF)


def history_coverage(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return P.history_coverage(wh.daily_facts, wh.coin_versions, AS_OF, SUMMARY_DAYS)


def intraday_count_today(spark, base) -> DataFrame:
    return P.intraday_count_today(_wh(spark, base).intraday_facts, TODAY_AS_OF)


# ------------------------------------------------------------------ screener

def _stats(wh: Warehouse) -> DataFrame:
    return P.period_stats(wh.daily_facts, wh.coin_versions, RANGE_FROM, RANGE_TO)


def period_stats(spark, base) -> DataFrame:
    return _stats(_wh(spark, base))


def screen_filters(spark, base) -> DataFrame:
    return S.screen_filters(_stats(_wh(spark, base)), min_market_cap=1e8, min_avg_volume=1e6,
                            max_end_rank=5000, min_end_price=0.01)


def _screen(spark, base, metric, condition, threshold=None) -> DataFrame:
    return S.run_analysis(_stats(_wh(spark, base)), metric, condition, threshold, top_n=TOP_N).select(*S.SCREEN_COLUMNS)


def screen_up_percent(spark, base) -> DataFrame:
    matches = S.run_analysis(_stats(_wh(spark, base)), "price", "increased_by_percent", PERCENT_THRESHOLD)
    return matches.select(*P.PERIOD_STATS_COLUMNS, "position")


def screen_down_percent(spark, base) -> DataFrame:
    return _screen(spark, base, "price", "decreased_by_percent", PERCENT_THRESHOLD)


def screen_up_amount(spark, base) -> DataFrame:
    return _screen(spark, base, "price", "increased_by_amount", AMOUNT_THRESHOLD)


def screen_down_amount(spark, base) -> DataFrame:
    return _screen(spark, base, "price", "decreased_by_amount", AMOUNT_THRESHOLD)


def screen_top_gainers(spark, base) -> DataFrame:
    return _screen(spark, base, "price", "top_n")


def screen_top_losers(spark, base) -> DataFrame:
    return _screen(spark, base, "price", "bottom_n")


def screen_top_volume(spark, base) -> DataFrame:
    return _screen(spark, base, "volume", "top_n")


def screen_rank_improved(spark, base) -> DataFrame:
    return _screen(spark, base, "market_cap_rank", "improved_by", RANK_THRESHOLD)


def screen_rank_declined(spark, base) -> DataFrame:
    return _screen(spark, base, "market_cap_rank", "declined_by", RANK_THRESHOLD)


def screen_most_volatile(spark, base) -> DataFrame:
    return _screen(spark, base, "volatility", "top_n")


def screen_least_volatile(spark, base) -> DataFrame:
    return _screen(spark, base, "volatility", "bottom_n")


def screen_page(spark, base) -> DataFrame:
    matches, order = S.analysis_matches(_stats(_wh(spark, base)), "price", "increased_by_percent", PERCENT_THRESHOLD)
    return S.screen_page(matches, "avg_volume", "asc", 25, 0, analysis_order=order).select(
        "page_position", "coin_id", "avg_volume", "percent_change")


def screen_summary(spark, base) -> DataFrame:
    matches, _ = S.analysis_matches(_stats(_wh(spark, base)), "price", "increased_by_percent", PERCENT_THRESHOLD)
    return S.screen_summary(matches)


def screener_query(spark, base) -> DataFrame:
    return S.screener_query(_stats(_wh(spark, base)), "price", "increased_by_percent", PERCENT_THRESHOLD,
                            filters={"min_market_cap": 1e8}, sort_by="market_cap_usd", sort_order="desc",
                            limit=25, offset=0)


def export_csv(spark, base) -> DataFrame:
    """The 7-day screener matches as spreadsheet-safe text rows (write them with ``screener.write_csv``)."""
    wh = _wh(spark, base)
    stats = P.period_stats(wh.daily_facts, wh.coin_versions, P.period_start(AS_OF, MOVER_DAYS), None)
    matches = S.run_analysis(stats, "price", "increased_by_percent", PERCENT_THRESHOLD)
    return S.export_rows(matches)


# ------------------------------------------------------------------ signals

def market_breadth(spark, base) -> DataFrame:
    return M.market_breadth(_live(_wh(spark, base)))


def top_movers_24h(spark, base) -> DataFrame:
    return M.top_movers_24h(_live(_wh(spark, base)))


def most_active(spark, base) -> DataFrame:
    return M.most_active(_live(_wh(spark, base)))


def positive_momentum(spark, base) -> DataFrame:
    return M.positive_momentum(_live(_wh(spark, base)))


def unusual_activity(spark, base) -> DataFrame:
    return M.unusual_activity(_live(_wh(spark, base)))


def attention_list(spark, base) -> DataFrame:
    return M.attention_list(_live(_wh(spark, base)))


def _observations(wh: Warehouse) -> DataFrame:
    return V.daily_observations(wh.daily_facts, wh.coin_versions)


def avg_daily_movement(spark, base) -> DataFrame:
    return M.avg_daily_movement(_observations(_wh(spark, base)))


def coin_profile(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return M.coin_profile(_live(wh), _observations(wh))


def coin_classes(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return M.coin_classes(_live(wh), _observations(wh))


# ---------------------------------------------------------------- portfolios

def _prices(wh: Warehouse) -> DataFrame:
    return V.symbol_prices(_live(wh))


def value_holdings(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return PF.value_holdings(wh.portfolio_holdings, _prices(wh))


def portfolio_totals(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return PF.portfolio_totals(wh.portfolios, PF.value_holdings(wh.portfolio_holdings, _prices(wh)))


def portfolio_risk(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return R.portfolio_risk(wh.portfolios, wh.portfolio_holdings, _prices(wh), V.daily_observations(wh.daily_facts, wh.coin_versions))


def apply_portfolio_changes(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return PF.apply_portfolio_changes(PF.portfolio_change_log(wh.portfolios, wh.portfolio_edits))


def apply_holding_changes(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    plog = PF.portfolio_change_log(wh.portfolios, wh.portfolio_edits)
    final = PF.resulting_portfolios(wh.portfolios, wh.portfolio_edits, plog)
    hlog = PF.holding_change_log(wh.portfolio_holdings, wh.portfolio_edits, final, plog, _prices(wh))
    return PF.apply_holding_changes(hlog)


# -------------------------------------------------------------------- ledger

def _ledger(wh: Warehouse) -> DataFrame:
    """The ledger as last settled; where no settlement was ever written, all orders are settled now."""
    if wh.holds("order_outcomes"):
        return wh.order_outcomes
    priced = L.price_orders(wh.trade_orders, wh.staged_quotes, wh.pipeline_runs)
    return L.settle_ledger(priced, wh.paper_accounts)


def price_orders(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return L.price_orders(wh.trade_orders, wh.staged_quotes, wh.pipeline_runs).select(*L.PRICE_ORDER_COLUMNS)


def settle_orders(spark, base) -> DataFrame:
    return L.settle_orders(_ledger(_wh(spark, base)))


def positions(spark, base) -> DataFrame:
    return L.positions(_ledger(_wh(spark, base)))


def realized_pnl(spark, base) -> DataFrame:
    return L.realized_pnl(_ledger(_wh(spark, base)))


def trade_history(spark, base) -> DataFrame:
    return L.trade_history(_ledger(_wh(spark, base)), 20)


def _valued(wh: Warehouse):
    # The settled ledger feeds several aggregates of one plan. Its fold runs in
    # Python above the shuffle, so shuffle reuse would still repeat it; writing
    # it once to the shared checkpoint folder runs the fold once and cuts the
    # lineage. The valued positions feed every account figure and are written
    # once too; the per-account figures are one aggregate over them and stay lazy.
    # A settled warehouse has the ledger already, so nothing runs while the plan is built.
    prices = _prices(wh)
    if wh.holds("order_outcomes"):
        valued = L.value_positions(wh.order_outcomes, wh.paper_accounts, prices)
        return wh.order_outcomes, valued, L.account_figures(wh.order_outcomes, wh.paper_accounts, prices, valued)
    ledger = materialize(_ledger(wh), "ledger")
    valued = materialize(L.value_positions(ledger, wh.paper_accounts, prices), "valued-positions")
    figures = L.account_figures(ledger, wh.paper_accounts, prices, valued)
    return ledger, valued, figures


def value_positions(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, _ = _valued(wh)
    return valued


def account_summary(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, _, figures = _valued(wh)
    return figures.select(*L.ACCOUNT_SUMMARY_COLUMNS)


def diversification(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, _ = _valued(wh)
    return R.diversification(valued, wh.paper_accounts)


def risk_level(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, _ = _valued(wh)
    return R.risk_level(valued, wh.paper_accounts)


def allocation(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, figures = _valued(wh)
    return R.allocation(valued, figures)


def position_extremes(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, figures = _valued(wh)
    return R.position_extremes(valued, figures)


def health_score(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, figures = _valued(wh)
    return R.health_score(valued, figures)


def account_milestones(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    ledger, valued, figures = _valued(wh)
    return R.account_milestones(ledger, valued, figures, wh.trade_orders, AS_OF)


def account_review(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    _, valued, figures = _valued(wh)
    return R.account_review(valued, figures, wh.paper_accounts)


def equity_history(spark, base) -> DataFrame:
    """Cash, holdings value and equity of every account at the end of each day of the first quarter."""
    wh = _wh(spark, base)
    return E.equity_history(_ledger(wh), wh.paper_accounts, wh.daily_facts, wh.coin_versions, EQUITY_FROM, EQUITY_TO)


# -------------------------------------------------------------------- trends

def screen_backtest(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return T.screen_backtest(wh.daily_facts, wh.coin_versions, PERCENT_THRESHOLD, MOVER_DAYS)


def unusual_volatility(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return T.unusual_volatility(wh.daily_facts, wh.coin_versions, MOVER_DAYS)


def market_index(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return T.market_index(wh.daily_facts, wh.coin_versions)


# -------------------------------------------------------------------- health

def warehouse_counts(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return H.warehouse_counts(wh.daily_facts, wh.intraday_facts, wh.coin_versions)


def latest_runs(spark, base) -> DataFrame:
    return H.latest_runs(_wh(spark, base).pipeline_runs)


def recent_failures(spark, base) -> DataFrame:
    return H.recent_failures(_wh(spark, base).pipeline_runs, AS_OF)


def duplicate_keys(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return H.duplicate_keys(wh.daily_facts, wh.intraday_facts)


def stale_coins(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return H.stale_coins(wh.daily_facts, wh.coin_versions)


def missing_dates(spark, base) -> DataFrame:
    return H.missing_dates(_wh(spark, base).daily_facts, GAP_TODAY)


def health_report(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return H.health_report(wh.pipeline_runs, wh.daily_facts, wh.intraday_facts, wh.coin_versions, AS_OF,
                           HEALTH_TODAY)


def run_audit(spark, base) -> DataFrame:
    return H.run_audit(_wh(spark, base).pipeline_runs)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "annotations", "DataFrame", "SparkSession", "materialize", "ship_package", "E", "H", "L", "P", "PF", "R", "S", "M", "T", "V", "Warehouse"}]
