"""Parsing landed vendor payloads: market lists, coin histories and price charts.

Each landing holds one raw JSON response in ``body``. Bodies are parsed on the
JVM as VARIANT values (``try_parse_json``) and exploded with ``posexplode``, so
parsing scales with the landing table. Spark's JSON readers accept trailing
text after a value, so strict validity (one JSON value, nothing after it, no
single quotes) comes from a small Arrow-batched check in Python.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKETS = "coins/markets"
HISTORY = "coins/history"
CHART = "coins/market_chart"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _strict_json(bodies: pd.Series) -> pd.DataFrame:
    """Kind of each body, and its text written anew where an object repeats a key (the last value counts)."""
    repeated = False

    def members(pairs: list[tuple]) -> dict:
        nonlocal repeated
        found = dict(pairs)
        repeated = repeated or len(found) < len(pairs)
        return found

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    kinds, texts = [], []
    for body in bodies:
        repeated, kind, text = False, None, None
        if isinstance(body, str):
            try:
                value = json.loads(body, object_pairs_hook=members, parse_constant=refuse)
                kind = "array" if isinstance(value, list) else "object" if isinstance(value, dict) else "scalar"
                text = json.dumps(value) if repeated else None
            except (ValueError, RecursionError):
                kind = "invalid"
        kinds.append(kind)
        texts.append(text)
    return pd.DataFrame({"kind": pd.Series(kinds, dtype=object), "text": pd.Series(texts, dtype=object)})


def with_json(rows: DataFrame, body: str = "body") -> DataFrame:
    """``rows`` with ``_kind`` ('array', 'object', 'scalar', 'invalid'; NULL for a NULL body) and ``_v``, its VARIANT.

    A text is valid when the strict check and Spark's parser both accept it: one JSON
    value, nothing after it, no NaN or Infinity. Repeated keys are valid; the last one counts.
    """
    check = F.pandas_udf(_strict_json, "kind string, text string")
    checked = rows.withColumn("_json", check(F.col(body)))
    value = F.when(F.col("_json.kind") != "invalid", F.try_parse_json(F.coalesce("_json.text", body)))
    checked = checked.withColumn("_v", value)
    unread = F.col("_json.kind").isNotNull() & F.col("_v").isNull()
    return checked.withColumn("_kind", F.when(unread, "invalid").otherwise(F.col("_json.kind"))).drop("_json")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    """The VARIANT holds a JSON number."""
    return F.coalesce(variant_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_json_null(v: Column) -> Column:
    """The field is absent or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def as_number(e: Column, path: str, kind: str = "double") -> Column:
    """A finite JSON number, or a string holding one, as ``kind``; anything else (also true and false) NULL.

    Only true and false have to be told apart by their type: other values that are no numbers have no
    double, and NaN is greater than infinity. This is evaluated for every field of every element.
    """
    value = F.try_variant_get(e, path, "double")
    finite = (F.abs(value) < float("inf")) & (variant_type(field(e, path)) != "BOOLEAN")
    return F.when(finite, value if kind == "double" else F.try_variant_get(e, path, kind))


def as_whole(e: Column, path: str) -> Column:
    """A whole JSON number, or a string holding one, as an int; 2.5 is NULL."""
    value = as_number(e, path)
    return F.when(value == F.floor(value), value.try_cast("int"))


# ------------------------------------------------------------- market lists

SNAPSHOT_FIELDS = [
    ("coin_id", "$.id", "string"),
    ("symbol", "$.symbol", "string"),
    ("name", "$.name", "string"),
    ("current_price", "$.current_price", "double"),
    ("market_cap", "$.market_cap", "double"),
    ("market_cap_rank", "$.market_cap_rank", "int"),
    ("total_volume", "$.total_volume", "double"),
    ("circulating_supply", "$.circulating_supply", "double"),
    ("image_url", "$.image", "string"),
    ("price_change_percentage_24h", "$.price_change_percentage_24h", "double"),
]


def snapshot_elements(landings: DataFrame) -> DataFrame:
    """Market-list landings exploded into elements, keeping each element as a VARIANT (``_elem``).

    A landing whose body is NULL, not strictly valid JSON, or not an array gives
    one row with a NULL position and ``is_list`` false; an empty array gives one
    with a NULL position and ``is_list`` true.
    """
    rows = with_json(landings.filter(F.col("endpoint") == MARKETS).select("landing_id", "run_id", "fetched_at", "body"))
    is_list = F.coalesce(F.col("_kind") == "array", F.lit(False))
    items = F.when(is_list, F.try_variant_get("_v", "$", "array<variant>"))
    return rows.select("landing_id", "run_id", "fetched_at", is_list.alias("is_list"), F.posexplode_outer(items).alias("position", "_elem"))


def snapshot_values(elements: DataFrame) -> DataFrame:
    """Typed fields of each element: absent or non-convertible values are NULL; numeric strings convert."""
    e = F.col("_elem")
    cols = []
    for name, path, kind in SNAPSHOT_FIELDS:
        if kind == "string":
            v = field(e, path)
            cols.append(F.when(is_string(v), F.try_variant_get(e, path, "string")).alias(name))
        else:
            cols.append((as_whole(e, path) if kind == "int" else as_number(e, path)).alias(name))
    return elements.select("*", *cols)


def parse_snapshots(landings: DataFrame) -> DataFrame:
    """One row per element of each market-list landing (or one marker row for a landing that is not a list)."""
    parsed = snapshot_values(snapshot_elements(landings)).filter(~F.col("is_list") | F.col("position").isNotNull())
    return parsed.select(
        "landing_id", "run_id", "is_list", F.col("position").cast("int").alias("position"),
        *[name for name, _, _ in SNAPSHOT_FIELDS],
    )


# --------------------------------------------------------------- histories

def parse_history(landings: DataFrame, currency: str = "usd") -> DataFrame:
    """One dated quote per coin-history landing, or ``parsed`` false when the body is not a JSON object.

    Price, cap and volume are the ``currency`` entries of the nested maps
    (NULL if absent); no price means "no data". Absent symbol or name becomes ''.
    """
    rows = with_json(landings.filter((F.col("endpoint") == HISTORY) & F.col("body").isNotNull()).select(
        "landing_id", "run_id", "fetched_at", "coin_id", "request_date", "body")).withColumn("parsed", F.col("_kind") == "object")
    v = F.when(F.col("parsed"), F.col("_v"))
    data = field(v, "$.market_data")

    def money(name):
        return as_number(data, f"$.{name}.{currency}")

    def text(path):
        t = field(v, path)
        return F.when(F.col("parsed"), F.coalesce(F.when(is_string(t), F.try_variant_get(v, path, "string")), F.lit("")))

    price = money("current_price")
    return rows.select(
        "landing_id", "parsed",
        F.when(F.col("parsed"), F.col("coin_id")).alias("coin_id"),
        F.when(F.col("parsed"), F.col("request_date")).alias("snapshot_date"),
        text("$.symbol").alias("symbol"),
        text("$.name").alias("name"),
        price.alias("current_price"),
        money("market_cap").alias("market_cap"),
        money("total_volume").alias("total_volume"),
        as_whole(v, "$.market_cap_rank").alias("market_cap_rank"),
        F.lit(None).cast("double").alias("circulating_supply"),
        F.when(F.col("parsed"), price.isNotNull()).alias("has_data"),
        "run_id", "fetched_at",
    )


HISTORY_COLUMNS = ["landing_id", "parsed", "coin_id", "snapshot_date", "symbol", "name", "current_price",
                   "market_cap", "total_volume", "market_cap_rank", "circulating_supply", "has_data"]


# ------------------------------------------------------------------ charts

def _pair_parts(elem: Column):
    """(is a two-number pair, epoch ms, value) of one series element."""
    first, second = field(elem, "$[0]"), field(elem, "$[1]")
    size = F.size(F.coalesce(F.try_variant_get(elem, "$", "array<variant>"), F.array()))
    ok = (size == 2) & is_number(first) & is_number(second)
    return ok, F.try_variant_get(elem, "$[0]", "double").cast("bigint"), F.try_variant_get(elem, "$[1]", "double")


def chart_bodies(landings: DataFrame) -> DataFrame:
    """Price-chart landings whose body is strictly a JSON object, with the body as a VARIANT."""
    rows = with_json(landings.filter((F.col("endpoint") == CHART) & F.col("body").isNotNull()).select(
        "landing_id", "run_id", "fetched_at", "coin_id", "body"))
    return rows.filter("_kind = 'object'").select("landing_id", "run_id", "fetched_at", "coin_id", "_v")


def _pairs(path: str) -> Column:
    """The two-number pairs of one series, in list order, as (ms, position, value)."""
    listed = F.coalesce(F.try_variant_get("_v", path, "array<variant>"), F.array())

    def pair(elem: Column, position: Column) -> Column:
        ok, ms, value = _pair_parts(elem)
        return F.struct(ok.alias("ok"), ms.alias("ms"), position.alias("position"), value.alias("value"))

    return F.filter(F.transform(listed, pair), lambda p: p["ok"])


def _in_time_order(pairs: str) -> Column:
    return F.array_sort(F.transform(pairs, lambda p: F.struct(p["ms"].alias("ms"), p["position"].alias("position"), p["value"].alias("value"))))


def _by_time(ordered: str) -> Column:
    """A map from millisecond to value, of pairs in time order; of a repeated millisecond the last-listed pair counts.

    Each pair is put beside the next one, so the work grows with the length of the series.
    """
    following = F.slice(F.col(ordered)["ms"], F.lit(2), F.size(ordered))
    beside = F.arrays_zip(F.col(ordered).alias("pair"), following.alias("following"))
    last = F.filter(beside, lambda b: ~F.coalesce(b["following"] == b["pair"]["ms"], F.lit(False)))
    return F.map_from_entries(F.transform(last, lambda b: F.struct(b["pair"]["ms"], b["pair"]["value"])))


def parse_chart(landings: DataFrame) -> DataFrame:
    """One row per two-number price pair (repeats kept), with cap and volume matched on the exact millisecond.

    Everything happens inside a landing's row: nothing is shuffled, and the plan also runs on a stream.
    """
    keys = ["landing_id", "coin_id", "run_id", "fetched_at"]
    series = chart_bodies(landings).select(
        *keys, _pairs("$.prices").alias("prices"), _pairs("$.market_caps").alias("caps"), _pairs("$.total_volumes").alias("volumes"))
    ordered = series.select(*keys, "prices", _in_time_order("caps").alias("caps"), _in_time_order("volumes").alias("volumes"))
    matched = ordered.select(*keys, "prices", _by_time("caps").alias("caps"), _by_time("volumes").alias("volumes"))
    points = F.transform("prices", lambda p: F.struct(
        p["position"].alias("position"), F.timestamp_millis(p["ms"]).alias("observation_timestamp"), p["value"].alias("price"),
        F.try_element_at("caps", p["ms"]).alias("market_cap"), F.try_element_at("volumes", p["ms"]).alias("volume")))
    return matched.select(*keys, F.explode(points).alias("point")).select(
        "landing_id", "coin_id", "point.*", "run_id", "fetched_at")


CHART_COLUMNS = ["landing_id", "coin_id", "position", "observation_timestamp", "price", "market_cap", "volume"]
