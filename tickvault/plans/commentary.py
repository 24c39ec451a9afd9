"""Ready-made commentary queries: prompt table, parsed responses and responses with fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickvault.operators import commentary as C
from tickvault.operators import risk as R
from tickvault.operators import signals as M
from tickvault.plans.analytics import _live, _observations, _valued, _wh


def _subjects(wh):
    live = _live(wh)
    observations = _observations(wh)
    breadth = M.market_breadth(live)
    movers = M.top_movers_24h(live)
    active = M.most_active(live)
    profiles = M.coin_profile_rows(live, observations)
    classes = M.classify(profiles)
    _, valued, figures = _valued(wh)
    review = R.account_review(valued, figures, wh.paper_accounts)
    extremes = R.position_extremes(valued, figures)
    return breadth, movers, active, profiles.select(*M.PROFILE_COLUMNS), classes, review, extremes


def prompt_table(spark, base) -> DataFrame:
    """One system and user prompt for the market, each live coin and each account."""
    wh = _wh(spark, base)
    breadth, movers, active, profiles, classes, review, extremes = _subjects(wh)
    return (
        C.market_prompts(breadth, movers, active)
        .unionByName(C.coin_prompts(profiles, classes))
        .unionByName(C.account_prompts(review, extremes))
    )


def parse_insights(spark, base) -> DataFrame:
    return C.parse_insights(_wh(spark, base).model_responses)


def fallback_insights(spark, base) -> DataFrame:
    """Every response with the model's sections when valid, else the subject's rule-based bullets."""
    wh = _wh(spark, base)
    breadth, movers, active, profiles, classes, review, extremes = _subjects(wh)
    fallbacks = (
        C.market_fallback(breadth, movers, active)
        .unionByName(C.coin_fallback(profiles, classes))
        .unionByName(C.account_fallback(review, extremes))
    )
    return C.insights_with_fallback(C.parse_insights(wh.model_responses), fallbacks)


__all__ = ["prompt_table", "parse_insights", "fallback_insights"]

