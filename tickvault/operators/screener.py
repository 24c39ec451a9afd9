"""The coin screener: period statistics, bound filters, one analysis, paging, summary and CSV export.

A request runs period statistics, the optional bounds, exactly one analysis
chosen by a (metric, condition) pair, then an optional re-sort, a page and a
summary over all matches. Analyses are a registry of Column predicates and
orderings, so adding one never touches the plan code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.ordering import global_position, pick_first, top_k

SCREEN_COLUMNS = [
    "coin_id", "symbol", "start_price", "end_price", "dollar_change", "percent_change", "avg_volume",
    "volatility_percent", "start_rank", "end_rank", "rank_change", "observation_count", "position",
]


@dataclass(frozen=True)
class Analysis:
    """One screener analysis: a field, a comparison with the threshold (or a top-N), and a direction."""

    field: str
    ascending: bool
    comparison: str | None  # ">=" (at least t), "<=-" (at most -t), or None for a top-N list

    def predicate(self, threshold: float | None) -> Column:
        c = F.col(self.field)
        if self.comparison is None:
            return c.isNotNull()
        if threshold is None:
            raise ValueError("this analysis needs a threshold")
        if self.comparison == ">=":
            return c >= F.lit(float(threshold))
        return c <= F.lit(-float(threshold))


# (metric, condition) -> analysis. The ``market_cap`` metric is declared by the
# request model but has no analysis; asking for it is an error like any other
# unknown pair.
ANALYSES: dict[tuple[str, str], Analysis] = {
    ("price", "increased_by_percent"): Analysis("percent_change", False, ">="),
    ("price", "decreased_by_percent"): Analysis("percent_change", True, "<=-"),
    ("price", "increased_by_amount"): Analysis("dollar_change", False, ">="),
    ("price", "decreased_by_amount"): Analysis("dollar_change", True, "<=-"),
    ("price", "top_n"): Analysis("percent_change", False, None),
    ("price", "bottom_n"): Analysis("percent_change", True, None),
    ("volume", "top_n"): Analysis("avg_volume", False, None),
    ("market_cap_rank", "improved_by"): Analysis("rank_change", False, ">="),
    ("market_cap_rank", "declined_by"): Analysis("rank_change", True, "<=-"),
    ("volatility", "top_n"): Analysis("volatility_percent", False, None),
    ("volatility", "bottom_n"): Analysis("volatility_percent", True, None),
}

METRICS = ("price", "volume", "market_cap", "market_cap_rank", "volatility")

SORT_FIELDS = {
    "percent_change": "percent_change",
    "dollar_change": "dollar_change",
    "end_price": "end_price",
    "avg_volume": "avg_volume",
    "rank_change": "rank_change",
    "market_cap_usd": "market_cap_usd",
    "market_cap": "market_cap_usd",
    "volatility_percent": "volatility_percent",
    "volatility": "volatility_percent",
}


def resolve_analysis(metric: str, condition: str, threshold: float | None) -> Analysis:
    """The analysis for a (metric, condition) pair; unknown pairs and missing thresholds are errors."""
    analysis = ANALYSES.get((metric, condition))
    if analysis is None:
        raise ValueError(f"unsupported analysis: metric={metric!r} condition={condition!r}")
    if analysis.comparison is not None and threshold is None:
        raise ValueError(f"analysis {metric}/{condition} needs a threshold")
    return analysis


def screen_filters(
    stats: DataFrame,
    min_market_cap: float | None = None,
    max_market_cap: float | None = None,
    min_avg_volume: float | None = None,
    min_end_rank: int | None = None,
    max_end_rank: int | None = None,
    min_end_price: float | None = None,
    max_end_price: float | None = None,
) -> DataFrame:
    """Inclusive optional bounds; a NULL value fails every bound set on it. Runs after the aggregate."""
    bounds = [
        ("market_cap_usd", min_market_cap, ">="), ("market_cap_usd", max_market_cap, "<="),
        ("avg_volume", min_avg_volume, ">="),
        ("end_rank", min_end_rank, ">="), ("end_rank", max_end_rank, "<="),
        ("end_price", min_end_price, ">="), ("end_price", max_end_price, "<="),
    ]
    cond = F.lit(True)
    for column, bound, op in bounds:
        if bound is None:
            continue
        c = F.col(column)
        term = (c >= F.lit(bound)) if op == ">=" else (c <= F.lit(bound))
        cond = cond & F.coalesce(term, F.lit(False))
    return stats.filter(cond)


def analysis_matches(stats: DataFrame, metric: str, condition: str, threshold: float | None = None,
                     top_n: int = 25) -> tuple[DataFrame, list[Column]]:
    """The rows one analysis keeps, unnumbered, with the analysis order (field direction, then coin_id).

    Top-N analyses keep at most N rows (a distributed top-k).
    """
    analysis = resolve_analysis(metric, condition, threshold)
    field = F.col(analysis.field)
    order = [field.asc() if analysis.ascending else field.desc(), F.col("coin_id").asc()]
    matches = stats.filter(analysis.predicate(threshold))
    if analysis.comparison is None:
        matches = matches.orderBy(*order).limit(top_n)
    return matches, order


def run_analysis(stats: DataFrame, metric: str, condition: str, threshold: float | None = None,
                 top_n: int = 25) -> DataFrame:
    """Apply one analysis. Thresholded analyses return all matches; top-N lists return at most N rows.

    Matches are numbered by the analysis field in its direction, ties by coin_id.
    """
    analysis = resolve_analysis(metric, condition, threshold)
    matches, order = analysis_matches(stats, metric, condition, threshold, top_n)
    if analysis.comparison is None:
        return matches.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_position(matches, order)


def screen_page(matches: DataFrame, sort_by: str | None = None, sort_order: str = "desc",
                limit: int = 25, offset: int = 0, analysis_order: list[Column] | None = None) -> DataFrame:
    """One page of matches, re-sorted by ``sort_by`` (NULLs last either way, ties by coin_id).

    Without ``sort_by`` the analysis order is kept (``analysis_order``, or the
    ``position`` column of numbered matches) and ``sort_order`` is ignored.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must not be negative")
    if sort_by is not None:
        if sort_by not in SORT_FIELDS:
            raise ValueError(f"unsupported sort field: {sort_by!r}")
        if sort_order not in ("asc", "desc"):
            raise ValueError("sort_order must be 'asc' or 'desc'")
        c = F.col(SORT_FIELDS[sort_by])
        order = [c.asc_nulls_last() if sort_order == "asc" else c.desc_nulls_last(), F.col("coin_id").asc()]
    else:
        order = analysis_order or [F.col("position").asc()]
    if offset == 0:
        # The first page is a top-k of at most 200 rows.
        page = matches.orderBy(*order).limit(limit)
        return page.withColumn("page_position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # A deeper page numbers all matches across partitions and keeps its window, so no task holds
    # the ``offset`` rows before it.
    numbered = global_position(matches, order, "_n", "bigint")
    page = numbered.filter((F.col("_n") > offset) & (F.col("_n") <= offset + limit))
    return page.withColumn("page_position", (F.col("_n") - offset).cast("int")).drop("_n")


def screen_summary(matches: DataFrame) -> DataFrame:
    """One row over all matches before paging: count, mean change, extremes with symbols, mean volume."""
    change = F.col("percent_change")
    picked = F.struct(change.alias("change"), F.col("symbol").alias("symbol"))
    stats = matches.agg(
        F.count(F.lit(1)).alias("match_count"),
        F.avg("percent_change").alias("mean_percent_change"),
        F.avg("avg_volume").alias("mean_avg_volume"),
        pick_first(picked, [-change, F.col("coin_id")], change.isNotNull()).alias("_largest"),
        pick_first(picked, [change, F.col("coin_id")], change.isNotNull()).alias("_smallest"),
    )
    return (
        stats.select("*", F.col("_largest.change").alias("largest_change"), F.col("_largest.symbol").alias("largest_symbol"),
                     F.col("_smallest.change").alias("smallest_change"),
                     F.col("_smallest.symbol").alias("smallest_symbol"))
        .select("match_count", "mean_percent_change", "largest_change", "largest_symbol", "smallest_change",
                "smallest_symbol", "mean_avg_volume")
    )


def screener_query(stats: DataFrame, metric: str, condition: str, threshold: float | None = None,
                   filters: dict | None = None, sort_by: str | None = None, sort_order: str = "desc",
                   limit: int = 25, offset: int = 0) -> DataFrame:
    """A full request: bounds, one analysis, re-sort, page, and the match count before paging."""
    analysis_input = screen_filters(stats, **(filters or {}))
    matches, order = analysis_matches(analysis_input, metric, condition, threshold, top_n=limit)
    count = matches.agg(F.count(F.lit(1)).alias("match_count")).scalar()
    page = screen_page(matches, sort_by, sort_order, limit, offset, analysis_order=order)
    return page.select(
        F.col("page_position").alias("position"), "coin_id", "symbol", "percent_change", "avg_volume",
        "market_cap_usd", "end_rank", count.alias("match_count"),
    )


# ------------------------------------------------------------------ CSV export

EXPORT_LIMIT = 1000

# Header labels and the columns they show, in output order.
EXPORT_COLUMNS = [
    ("Symbol", "symbol"),
    ("Coin", "name"),
    ("Start Date", "start_date"),
    ("End Date", "end_date"),
    ("Start Price (USD)", "start_price"),
    ("End Price (USD)", "end_price"),
    ("Dollar Change (USD)", "dollar_change"),
    ("Percent Change", "percent_change"),
    ("Average Price (USD)", "avg_price"),
    ("Average Volume (USD)", "avg_volume"),
    ("Volatility Percent", "volatility_percent"),
    ("Start Rank", "start_rank"),
    ("End Rank", "end_rank"),
    ("Rank Change", "rank_change"),
    ("Market Cap (USD)", "market_cap_usd"),
    ("Observations", "observation_count"),
]

TEXT_FIELDS = ("symbol", "name")
FORMULA_PREFIX = r"^[=+\-@]"


def _plain_number(c: Column) -> Column:
    """A double as plain decimal text: no exponent, no trailing zeros."""
    as_decimal = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit("")).otherwise(F.coalesce(trimmed, F.format_string("%.6f", c)))


def export_rows(matches: DataFrame) -> DataFrame:
    """Matches in their order (at most 1,000, ignoring paging) as sixteen spreadsheet-safe text columns.

    NULL becomes an empty cell. Text starting with ``=``, ``+``, ``-`` or ``@``
    gets a leading apostrophe so spreadsheets do not run it; numbers are never
    prefixed and never in exponent form.
    """
    capped = matches.filter(F.col("position") <= EXPORT_LIMIT)
    cols = [F.col("position").alias("row_no")]
    for _, name in EXPORT_COLUMNS:
        c = F.col(name)
        if name in TEXT_FIELDS:
            text = F.when(c.rlike(FORMULA_PREFIX), F.concat(F.lit("'"), c)).otherwise(c)
            cols.append(F.coalesce(text, F.lit("")).alias(name))
        elif name in ("start_date", "end_date"):
            cols.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")).alias(name))
        elif name in ("start_rank", "end_rank", "rank_change", "observation_count"):
            cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(name))
        else:
            cols.append(_plain_number(c).alias(name))
    return capped.select(*cols)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write export rows as one CSV file with the header labels. At most 1,000 rows meet in one task."""
    labelled = rows.orderBy("row_no").select(*[F.col(name).alias(label) for label, name in EXPORT_COLUMNS])
    (
        labelled.coalesce(1).write.mode("overwrite")
        .option("header", True).option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
