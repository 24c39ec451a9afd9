"""Commentary tables: prompts out, model responses in, rule-based bullets when a response is unusable.

Calling a language model is outside the engine. This module produces one
prompt pair per subject (the market, each live coin, each account) carrying
its finished metrics as a JSON block, parses a table of responses into fixed
sections, and builds rule-based bullets that replace an invalid response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.metrics import text_trim
from tickvault.functions.scalars import with_scalars
from tickvault.sources.payloads import with_json

# Required sections of each response kind, in order.
SECTIONS = {
    "market": ["market_overview", "what_stands_out", "risk_and_caution"],
    "coin": ["overview", "performance", "market_position", "things_to_watch", "risk"],
    "account": ["strengths", "weaknesses", "interesting_observations", "risk_factors", "educational_notes"],
}
MAX_BULLETS = 3
DISCLAIMER = "This is an automated summary for information only, not financial advice."

SYSTEM_PROMPTS = {
    "market": ("You summarise a cryptocurrency market snapshot for a dashboard. Use only the figures given. "
               "Answer with one JSON object with the keys market_overview, what_stands_out and risk_and_caution, "
               "each a list of at most three short sentences."),
    "coin": ("You describe one cryptocurrency from the figures given. Use only those figures. Answer with one "
             "JSON object with the keys overview, performance, market_position, things_to_watch and risk, each a "
             "list of at most three short sentences."),
    "account": ("You review a paper-trading account from the figures given. Use only those figures. Answer with "
                "one JSON object with the keys strengths, weaknesses, interesting_observations, risk_factors and "
                "educational_notes, each a list of at most three short sentences."),
}


def _json_block(payload: Column) -> Column:
    return F.to_json(payload, {"ignoreNullFields": "false"})


def _user_prompt(intro: str, payload: Column) -> Column:
    return F.concat(F.lit(intro + "\n<metrics>\n"), _json_block(payload), F.lit("\n</metrics>"))


def market_prompts(breadth: DataFrame, movers: DataFrame, active: DataFrame) -> DataFrame:
    """One prompt pair for the whole live market: breadth plus the mover and activity lists."""
    def listed(df, name):
        entry = F.struct(F.upper("symbol").alias("symbol"), "price_change_percentage_24h", "volume_24h_usd",
                         "volume_share_percent")
        return df.agg(F.sort_array(F.collect_list(F.struct("position", entry.alias("e")))).alias(name))

    gainers = listed(movers.filter(F.col("side") == "gainers"), "_gainers")
    losers = listed(movers.filter(F.col("side") == "losers"), "_losers")
    most = listed(active, "_active")
    j = with_scalars(breadth, gainers, losers, most)
    payload = F.struct(
        "coin_count", "gainers", "losers", "unchanged", "mean_change", "total_market_cap", "total_volume", "direction",
        F.transform("_gainers", lambda x: x["e"]).alias("top_gainers"),
        F.transform("_losers", lambda x: x["e"]).alias("top_losers"),
        F.transform("_active", lambda x: x["e"]).alias("most_active"),
    )
    return j.select(
        F.lit("market").alias("kind"), F.lit("market").alias("subject_id"),
        F.lit(SYSTEM_PROMPTS["market"]).alias("system_prompt"),
        _user_prompt("Summarise this market snapshot.", payload).alias("user_prompt"))


def coin_prompts(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """One prompt pair per live coin from its profile and labels (ids dropped, symbol upper-cased)."""
    j = profiles.join(classes, "coin_id", "left")
    payload = F.struct(
        F.upper("symbol").alias("symbol"), "live_price", "price_change_percentage_24h", "market_cap_usd",
        "market_cap_rank", "observation_count", "trend_percent", "volatility_percent", "liquidity_percent",
        "avg_volume", "distance_from_high_percent", "distance_from_low_percent", "avg_daily_movement",
        "trend", "volatility", "liquidity", "market_tier", "volume_trend",
    )
    return j.select(
        F.lit("coin").alias("kind"), F.col("coin_id").alias("subject_id"),
        F.lit(SYSTEM_PROMPTS["coin"]).alias("system_prompt"),
        _user_prompt("Describe this coin.", payload).alias("user_prompt"))


def account_prompts(review: DataFrame, extremes: DataFrame) -> DataFrame:
    """One prompt pair per account from its review figures."""
    j = review.join(extremes.drop("position_count"), "account_id", "left")
    payload = F.struct(
        "equity", "return_percent", "diversification_score", "concentration", "health", "health_score",
        "position_count", "cash_percent", "largest_symbol", "smallest_symbol", "top_winner", "top_loser",
    )
    return j.select(
        F.lit("account").alias("kind"), F.col("account_id").cast("string").alias("subject_id"),
        F.lit(SYSTEM_PROMPTS["account"]).alias("system_prompt"),
        _user_prompt("Review this account.", payload).alias("user_prompt"))


# ------------------------------------------------------------------ parsing

_FENCE = r"(?s)^```(?:json)?[ \t]*\r?\n?(.*?)\r?\n?```$"


def strip_fence(text: Column) -> Column:
    """Trim the text and remove one surrounding code fence (with or without a ``json`` tag)."""
    t = text_trim(text)
    return F.when(t.rlike(_FENCE), text_trim(F.regexp_extract(t, _FENCE, 1))).otherwise(t)


def _string_list(v: Column, section: str) -> tuple[Column, Column]:
    arr = F.try_variant_get(v, f"$.{section}", "array<variant>")
    ok = arr.isNotNull() & F.forall(arr, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)))
    first = F.slice(F.try_variant_get(v, f"$.{section}", "array<string>"), 1, MAX_BULLETS)
    return ok, first


def parse_insights(responses: DataFrame) -> DataFrame:
    """Each response as its kind's sections (first three strings each), or ``valid`` false and NULL sections."""
    body = strip_fence(F.col("text"))
    rows = responses.select("response_id", "kind", "subject_id", body.alias("_body"))
    rows = with_json(rows, "_body").withColumn("_object", F.coalesce(F.col("_kind") == "object", F.lit(False))).drop("_kind")
    v = F.when(F.col("_object"), F.col("_v"))
    valid_by_kind = []
    map_by_kind = []
    for kind, sections in SECTIONS.items():
        oks, firsts = zip(*[_string_list(v, s) for s in sections])
        all_ok = F.lit(True)
        for ok in oks:
            all_ok = all_ok & ok
        valid_by_kind.append((kind, all_ok))
        map_by_kind.append((kind, F.map_from_arrays(F.array(*[F.lit(s) for s in sections]), F.array(*firsts))))
    valid = F.lit(False)
    sections_map = F.lit(None).cast("map<string,array<string>>")
    for (kind, ok), (_, m) in zip(valid_by_kind, map_by_kind):
        valid = F.when(F.col("kind") == kind, F.col("_object") & ok).otherwise(valid)
        sections_map = F.when(F.col("kind") == kind, m).otherwise(sections_map)
    parsed = rows.select("response_id", "kind", "subject_id", F.coalesce(valid, F.lit(False)).alias("valid"),
                         sections_map.alias("_sections"))
    return parsed.select("response_id", "kind", "subject_id", "valid",
                         F.when(F.col("valid"), F.col("_sections")).alias("sections"))


# ---------------------------------------------------------------- fallbacks

def _bullets(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def _fmt(pattern: str, *cols) -> Column:
    return F.format_string(pattern, *cols)


def _r(c: Column) -> Column:
    """Round to cents before formatting, so halves print as decimal arithmetic would."""
    return F.round(c, 2)


def market_fallback(breadth: DataFrame, movers: DataFrame, active: DataFrame) -> DataFrame:
    """Market bullets from our own figures: share of rising coins, turnover, spread of changes and volume concentration."""
    edges = movers.agg(
        F.max_by(F.upper("symbol"), "price_change_percentage_24h").alias("_best"), F.max("price_change_percentage_24h").alias("_high"),
        F.min_by(F.upper("symbol"), "price_change_percentage_24h").alias("_worst"), F.min("price_change_percentage_24h").alias("_low"))
    busy = active.agg(F.sum("volume_share_percent").alias("_share"), F.count(F.lit(1)).alias("_busy"))
    j = with_scalars(breadth, edges, busy)
    turnover = F.try_divide(F.col("total_volume") * 100.0, F.col("total_market_cap"))
    rising = F.try_divide(F.col("gainers") * 100.0, F.col("coin_count"))
    sections = F.create_map(
        F.lit("market_overview"), _bullets(
            F.when(rising.isNotNull(), _fmt("Advancing coins: %.1f%% of %d quoted.", F.round(rising, 1), F.col("coin_count"))),
            F.when(turnover.isNotNull(), _fmt("Turnover: %.2f%% of market value changed hands in a day.", _r(turnover)))),
        F.lit("what_stands_out"), _bullets(
            F.when(F.col("_high") > F.col("_low"), _fmt("%.2f points lie between the day's extremes, %s and %s.",
                                                        _r(F.col("_high") - F.col("_low")), F.col("_best"), F.col("_worst"))),
            F.when(F.col("_share").isNotNull(), _fmt("The %d busiest coins take %.1f%% of all volume.", F.col("_busy"), F.round("_share", 1)))),
        F.lit("risk_and_caution"), _bullets(F.lit(DISCLAIMER)),
    )
    return j.select(F.lit("market").alias("kind"), F.lit("market").alias("subject_id"), sections.alias("sections"))


def coin_fallback(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Rule-based coin bullets: known labels, 24h change, rank and distance from the high."""
    j = profiles.join(classes, "coin_id", "left")
    sym = F.upper("symbol")
    labels = [("trend", "Trend"), ("volatility", "Volatility"), ("liquidity", "Liquidity"),
              ("market_tier", "Market tier"), ("volume_trend", "Volume trend")]
    known = [F.when(F.col(c) != "unknown", F.format_string(f"{label}: %s.", F.col(c))) for c, label in labels]
    distance = F.col("distance_from_high_percent")
    sections = F.create_map(
        F.lit("overview"), F.slice(_bullets(*known), 1, MAX_BULLETS),
        F.lit("performance"), _bullets(F.when(F.col("price_change_percentage_24h").isNotNull(),
                                              _fmt("%s moved %+.2f%% in 24 hours.", sym, _r(F.col("price_change_percentage_24h"))))),
        F.lit("market_position"), _bullets(F.when(F.col("market_cap_rank").isNotNull(),
                                                  F.format_string("%s ranks #%d by market cap.", sym, F.col("market_cap_rank")))),
        F.lit("things_to_watch"), _bullets(F.when(
            distance.isNotNull(),
            _fmt("The price is %.2f%% %s its recorded high.", _r(F.abs(distance)),
                 F.when(distance > 0, F.lit("above")).when(distance < 0, F.lit("below")).otherwise(F.lit("at"))))),
        F.lit("risk"), _bullets(F.lit(DISCLAIMER)),
    )
    return j.select(F.lit("coin").alias("kind"), F.col("coin_id").alias("subject_id"), sections.alias("sections"))


def account_fallback(review: DataFrame, extremes: DataFrame) -> DataFrame:
    """Account bullets from our own figures: return, share of cash, number of positions and health score."""
    j = review.join(extremes.drop("position_count"), "account_id", "left")
    gain, cash, score = F.col("return_percent"), F.col("cash_percent"), F.col("health_score")
    sections = F.create_map(
        F.lit("strengths"), _bullets(
            F.when(gain > 0, _fmt("Equity has grown by %.2f%% since the account was opened.", _r(gain))),
            F.when(cash >= 20, _fmt("%.1f%% of equity is cash and can absorb a fall in prices.", F.round(cash, 1)))),
        F.lit("weaknesses"), _bullets(
            F.when(gain < 0, _fmt("Equity has shrunk by %.2f%% since the account was opened.", _r(-gain))),
            F.when(cash < 5, _fmt("Only %.1f%% of equity is cash.", F.round(cash, 1)))),
        F.lit("interesting_observations"), _bullets(
            F.when(F.col("largest_symbol").isNotNull(),
                   _fmt("Open positions: %d, the largest of them %s.", F.col("position_count"), F.col("largest_symbol")))),
        F.lit("risk_factors"), _bullets(F.when(score.isNotNull(), _fmt("Health score: %d out of 100.", score))),
        F.lit("educational_notes"), _bullets(F.lit(DISCLAIMER)),
    )
    return j.select(F.lit("account").alias("kind"), F.col("account_id").cast("string").alias("subject_id"),
                    sections.alias("sections"))


def insights_with_fallback(parsed: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Every response's sections: the model's when valid, otherwise the subject's rule-based bullets as a whole."""
    fb = fallbacks.select("kind", "subject_id", F.col("sections").alias("_fallback"))
    j = parsed.join(fb, ["kind", "subject_id"], "left")
    return j.select(
        "response_id", "kind", "subject_id",
        F.when(F.col("valid"), F.lit("model")).otherwise(F.lit("fallback")).alias("source"),
        F.when(F.col("valid"), F.col("sections")).otherwise(F.col("_fallback")).alias("sections"),
    )
