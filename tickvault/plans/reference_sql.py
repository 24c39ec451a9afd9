"""Reference SQL for DuckDB over the same tables (registered as views under their table names).

Each constant states, in plain SQL, what one query returns with its default
parameters. The tests run both and compare; the SQL is written independently
of the Spark plans (row-numbered first and last rows instead of the period
aggregate, subqueries instead of broadcast one-row joins).
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-03-31 00:00:00+00'"
TODAY_START = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
TODAY_AS_OF = "TIMESTAMPTZ '2026-03-30 12:00:00+00'"
TODAY_END = "TIMESTAMPTZ '2026-03-31 00:00:00+00'"

# Facts with their version's attributes, and one observation per coin and date.
HISTORY_CTE = """
hist AS (
  SELECT v.coin_id, v.symbol, v.name, v.image_url,
         make_date(f.date_key // 10000, (f.date_key // 100) % 100, f.date_key % 100) AS snapshot_date,
         f.price_usd, f.market_cap_usd, f.volume_24h_usd, f.circulating_supply, f.market_cap_rank,
         f.fact_key, f.coin_key, f.dw_loaded_at
  FROM daily_facts f JOIN coin_versions v ON v.coin_key = f.coin_key
),
obs AS (
  SELECT * FROM hist
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY dw_loaded_at, fact_key) = 1
)"""

MARKET_HISTORY = "WITH " + HISTORY_CTE + """
SELECT coin_id, symbol, name, image_url, snapshot_date, price_usd, market_cap_usd, volume_24h_usd,
       circulating_supply, market_cap_rank, fact_key, coin_key FROM hist"""

MARKET_INTRADAY = """
SELECT i.intraday_key, v.coin_id, v.symbol, v.name, v.image_url, i.observation_timestamp, i.price_usd,
       i.market_cap_usd, i.volume_24h_usd, i.source, i.run_id
FROM intraday_facts i JOIN coin_versions v ON v.coin_key = i.coin_key"""

LATEST_CTE = HISTORY_CTE + """,
latest AS (
  SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date DESC) = 1
)"""

SNAPSHOT_COLS = ("coin_id, symbol, name, image_url, snapshot_date, price_usd, market_cap_usd, volume_24h_usd, "
                 "circulating_supply, market_cap_rank")

LATEST_SNAPSHOT = "WITH " + LATEST_CTE + f"""
SELECT {SNAPSHOT_COLS},
       CAST(row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS INTEGER) AS position
FROM latest"""

MARKET_OVERVIEW = "WITH " + LATEST_CTE + """
SELECT max(snapshot_date) AS latest_date, count(*) AS coin_count,
       CAST(sum(market_cap_usd) AS DECIMAL(38,2)) AS total_market_cap,
       CAST(sum(volume_24h_usd) AS DECIMAL(38,2)) AS total_volume
FROM latest"""

TOP_MARKET_CAP = "WITH " + LATEST_CTE + f"""
SELECT * FROM (
  SELECT {SNAPSHOT_COLS},
         CAST(row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS INTEGER) AS market_cap_position
  FROM latest) WHERE market_cap_position <= 10"""

TOP_VOLUME = "WITH " + LATEST_CTE + f"""
SELECT * FROM (
  SELECT {SNAPSHOT_COLS},
         CAST(row_number() OVER (ORDER BY volume_24h_usd DESC NULLS LAST, coin_id) AS INTEGER) AS volume_position
  FROM latest) WHERE volume_position <= 10"""

LIVE_CTE = """
live AS (
  SELECT s.staging_id, s.run_id, s.ingested_at, s.coin_id, s.symbol, s.name, v.image_url,
         s.current_price AS price_usd, s.price_change_percentage_24h, s.market_cap AS market_cap_usd,
         s.total_volume AS volume_24h_usd, s.circulating_supply, s.market_cap_rank
  FROM staged_quotes s
  LEFT JOIN (SELECT coin_id, image_url FROM coin_versions WHERE is_current) v ON v.coin_id = s.coin_id
  WHERE s.run_id = (SELECT max(run_id) FROM staged_quotes)
)"""

LIVE_MARKET = "WITH " + LIVE_CTE + " SELECT * FROM live"

LIVE_OVERVIEW = "WITH " + LIVE_CTE + """
SELECT max(ingested_at) AS latest_ingested_at, count(*) AS coin_count,
       CAST(sum(market_cap_usd) AS DECIMAL(38,8)) AS total_market_cap,
       CAST(sum(volume_24h_usd) AS DECIMAL(38,8)) AS total_volume
FROM live HAVING count(*) > 0"""

LIVE_TOP = "WITH " + LIVE_CTE + """
SELECT * FROM (
  SELECT 'market_cap' AS metric,
         CAST(row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, coin_id, staging_id) AS INTEGER) AS position,
         coin_id, symbol, CAST(market_cap_usd AS DECIMAL(38,8)) AS value FROM live
  UNION ALL
  SELECT 'volume',
         CAST(row_number() OVER (ORDER BY volume_24h_usd DESC NULLS LAST, coin_id, staging_id) AS INTEGER),
         coin_id, symbol, CAST(volume_24h_usd AS DECIMAL(38,8)) FROM live
) WHERE position <= 10"""

SYMBOL_PRICES = "WITH " + LIVE_CTE + """
SELECT upper(trim(symbol, ' \t\n\r')) AS symbol, coin_id, name, image_url, price_usd, price_change_percentage_24h,
       market_cap_usd, volume_24h_usd, market_cap_rank
FROM live
QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' \t\n\r'))
                           ORDER BY market_cap_rank NULLS LAST, coin_id, staging_id) = 1"""

SYMBOL_STATUS = "WITH " + HISTORY_CTE + """,
syms AS (
  SELECT DISTINCT upper(trim(symbol, ' \t\n\r')) AS symbol FROM coin_versions
  UNION SELECT DISTINCT upper(trim(coin_symbol, ' \t\n\r')) FROM trade_orders
  UNION SELECT DISTINCT upper(trim(coin_symbol, ' \t\n\r')) FROM portfolio_holdings
)
SELECT s.symbol,
       EXISTS (SELECT 1 FROM hist h WHERE upper(trim(h.symbol, ' \t\n\r')) = s.symbol) AS has_history,
       EXISTS (SELECT 1 FROM coin_versions v WHERE upper(trim(v.symbol, ' \t\n\r')) = s.symbol) AS in_dimension
FROM syms s"""

COIN_HISTORY = "WITH " + HISTORY_CTE + """
SELECT fact_key, coin_id, symbol, name, snapshot_date, price_usd, market_cap_usd, volume_24h_usd, market_cap_rank
FROM hist WHERE snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'"""

COIN_INTRADAY = f"""
SELECT i.intraday_key, v.coin_id, v.symbol, i.observation_timestamp, i.price_usd, i.market_cap_usd, i.volume_24h_usd
FROM intraday_facts i JOIN coin_versions v ON v.coin_key = i.coin_key
WHERE i.observation_timestamp >= {TODAY_START}"""

COIN_SEARCH = "WITH " + LIVE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY market_cap_rank IS NULL, market_cap_rank,
                                CASE WHEN market_cap_rank IS NULL THEN name END NULLS FIRST, coin_id, staging_id)
            AS INTEGER) AS position,
       staging_id, coin_id, symbol, name, market_cap_rank
FROM live WHERE contains(lower(name), 'ka') OR contains(lower(symbol), 'ka')"""

COIN_SEARCH_TERMS = "WITH " + LIVE_CTE + """,
terms(term) AS (VALUES ('ka'), ('sv'), ('chain'), ('')),
m AS (
  SELECT t.term, l.* FROM live l
  JOIN terms t ON t.term = '' OR contains(lower(l.name), t.term) OR contains(lower(l.symbol), t.term)
)
SELECT term,
       CAST(row_number() OVER (PARTITION BY term ORDER BY market_cap_rank IS NULL, market_cap_rank,
                               CASE WHEN market_cap_rank IS NULL THEN name END NULLS FIRST, coin_id, staging_id)
            AS INTEGER) AS position,
       staging_id, coin_id, symbol, name, market_cap_rank
FROM m"""

DAILY_CLOSE_HISTORY = "WITH " + HISTORY_CTE + """
SELECT o.coin_id, o.snapshot_date, c.symbol, c.name, o.price_usd, o.market_cap_usd, o.volume_24h_usd
FROM obs o LEFT JOIN (SELECT coin_id, symbol, name FROM coin_versions WHERE is_current) c ON c.coin_id = o.coin_id"""


def _period(where: str) -> str:
    """First and last observation per coin in a range, plus range figures, from row-numbered observations."""
    return "WITH " + HISTORY_CTE + f""",
p AS (SELECT * FROM obs WHERE {where}),
firsts AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date) = 1),
lasts AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date DESC) = 1),
agg AS (SELECT coin_id, min(price_usd) AS lo, max(price_usd) AS hi, avg(price_usd::DOUBLE) AS avg_price,
               avg(volume_24h_usd::DOUBLE) AS avg_volume, count(*) AS n FROM p GROUP BY coin_id),
per AS (
  SELECT a.coin_id, l.symbol, l.name, l.image_url, f.snapshot_date AS start_date, l.snapshot_date AS end_date,
         f.price_usd::DOUBLE AS start_price, l.price_usd::DOUBLE AS end_price,
         (l.price_usd - f.price_usd)::DOUBLE AS dollar_change,
         (l.price_usd - f.price_usd)::DOUBLE / NULLIF(f.price_usd::DOUBLE, 0) * 100 AS percent_change,
         a.lo::DOUBLE AS low_price, a.hi::DOUBLE AS high_price, a.avg_price, a.avg_volume,
         (a.hi - a.lo)::DOUBLE / NULLIF(a.lo::DOUBLE, 0) * 100 AS volatility_percent,
         l.market_cap_usd::DOUBLE AS market_cap_usd, l.volume_24h_usd::DOUBLE AS volume_24h_usd,
         f.market_cap_rank AS start_rank, l.market_cap_rank AS end_rank,
         CAST(f.market_cap_rank - l.market_cap_rank AS INTEGER) AS rank_change, a.n AS observation_count
  FROM agg a JOIN firsts f USING (coin_id) JOIN lasts l USING (coin_id)
)"""


STATS_RANGE = "snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'"
PERIOD_COLS = ("coin_id, symbol, name, image_url, start_date, end_date, start_price, end_price, dollar_change, "
               "percent_change, low_price, high_price, avg_price, avg_volume, volatility_percent, market_cap_usd, "
               "start_rank, end_rank, rank_change, observation_count")
SCREEN_COLS = ("coin_id, symbol, start_price, end_price, dollar_change, percent_change, avg_volume, "
               "volatility_percent, start_rank, end_rank, rank_change, observation_count")

PERIOD_STATS = _period(STATS_RANGE) + f"\nSELECT {PERIOD_COLS} FROM per WHERE observation_count >= 2"

HISTORY_SUMMARY = _period("snapshot_date >= DATE '2026-03-01'") + """
SELECT coin_id, symbol, name, start_date AS period_start_date, end_date AS period_end_date,
       start_price AS period_start_price, end_price AS period_end_price, dollar_change AS absolute_change,
       percent_change, low_price AS min_price, high_price AS max_price, avg_price, observation_count
FROM per"""

DAILY_MOVERS = _period("snapshot_date >= DATE '2026-03-24'") + """
SELECT coin_id, symbol, name, start_price, end_price, percent_change, high_price, low_price, volatility_percent,
       volume_24h_usd, market_cap_usd, end_rank AS market_cap_rank, observation_count
FROM per WHERE observation_count >= 2"""

LEADERBOARD = _period("snapshot_date >= DATE '2026-03-24'") + """,
m AS (SELECT * FROM per WHERE observation_count >= 2 AND percent_change IS NOT NULL)
SELECT * FROM (
  SELECT 'gainers' AS side, CAST(row_number() OVER (ORDER BY percent_change DESC, coin_id) AS INTEGER) AS position,
         coin_id, symbol, percent_change FROM m
  UNION ALL
  SELECT 'losers', CAST(row_number() OVER (ORDER BY percent_change ASC, coin_id) AS INTEGER), coin_id, symbol,
         percent_change FROM m
) WHERE position <= 5"""

LEADER_HIGHLIGHTS = _period("snapshot_date >= DATE '2026-03-24'") + """,
m AS (SELECT * FROM per WHERE observation_count >= 2 AND percent_change IS NOT NULL),
hv AS (SELECT coin_id, symbol, volume_24h_usd AS value FROM m WHERE volume_24h_usd IS NOT NULL
       ORDER BY volume_24h_usd DESC, coin_id LIMIT 1),
br AS (SELECT coin_id, symbol, end_rank::DOUBLE AS value FROM m WHERE end_rank IS NOT NULL
       ORDER BY end_rank, coin_id LIMIT 1),
mv AS (SELECT coin_id, symbol, volatility_percent AS value FROM m WHERE volatility_percent IS NOT NULL
       ORDER BY volatility_percent DESC, coin_id LIMIT 1)
SELECT 'highest_volume' AS highlight, hv.* FROM (SELECT 1) LEFT JOIN hv ON true
UNION ALL SELECT 'best_rank', br.* FROM (SELECT 1) LEFT JOIN br ON true
UNION ALL SELECT 'most_volatile', mv.* FROM (SELECT 1) LEFT JOIN mv ON true"""

HISTORY_COVERAGE = "WITH " + HISTORY_CTE + """,
seen AS (SELECT coin_id, count(*) AS n FROM obs WHERE snapshot_date >= DATE '2026-03-01' GROUP BY coin_id)
SELECT c.coin_id, 31 AS requested_days, coalesce(s.n, 0) AS observed_days,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'none' WHEN s.n < 31 THEN 'partial' ELSE 'full' END AS coverage,
       coalesce(s.n, 0) >= 2 AS chartable
FROM (SELECT DISTINCT coin_id FROM coin_versions WHERE is_current) c LEFT JOIN seen s USING (coin_id)"""

INTRADAY_COUNT_TODAY = f"SELECT count(*) AS intraday_rows FROM intraday_facts WHERE observation_timestamp >= {TODAY_START}"


def _intraday(where: str) -> str:
    return f"""WITH p AS (
  SELECT v.coin_id, v.symbol, v.name, i.* EXCLUDE (coin_key)
  FROM intraday_facts i JOIN coin_versions v ON v.coin_key = i.coin_key WHERE {where}
),
firsts AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY observation_timestamp, intraday_key) = 1),
lasts AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY observation_timestamp DESC, intraday_key) = 1),
agg AS (SELECT coin_id, min(price_usd) AS lo, max(price_usd) AS hi, avg(price_usd::DOUBLE) AS avg_price,
               min(observation_timestamp) AS first_time, max(observation_timestamp) AS last_time, count(*) AS n
        FROM p GROUP BY coin_id)"""


INTRADAY_SUMMARY = _intraday(f"i.observation_timestamp >= {TODAY_START} AND i.observation_timestamp < {TODAY_END}") + """
SELECT a.coin_id, a.lo::DOUBLE AS min_price, a.hi::DOUBLE AS max_price, a.avg_price, a.first_time, a.last_time,
       f.price_usd::DOUBLE AS first_price, l.price_usd::DOUBLE AS last_price,
       (l.price_usd - f.price_usd)::DOUBLE / NULLIF(f.price_usd::DOUBLE, 0) * 100 AS change_percent,
       a.n AS observation_count
FROM agg a JOIN firsts f USING (coin_id) JOIN lasts l USING (coin_id)"""

INTRADAY_MOVERS = _intraday(f"i.observation_timestamp BETWEEN {TODAY_START} AND {TODAY_AS_OF}") + ",\n" + \
    LATEST_CTE.strip() + """
SELECT a.coin_id, l.symbol, l.name, f.price_usd::DOUBLE AS start_price, l.price_usd::DOUBLE AS end_price,
       (l.price_usd - f.price_usd)::DOUBLE / NULLIF(f.price_usd::DOUBLE, 0) * 100 AS percent_change,
       a.hi::DOUBLE AS high_price, a.lo::DOUBLE AS low_price,
       (a.hi - a.lo)::DOUBLE / NULLIF(a.lo::DOUBLE, 0) * 100 AS volatility_percent,
       l.volume_24h_usd::DOUBLE AS volume_24h_usd, l.market_cap_usd::DOUBLE AS market_cap_usd,
       r.market_cap_rank, a.n AS observation_count
FROM agg a JOIN firsts f USING (coin_id) JOIN lasts l USING (coin_id)
LEFT JOIN latest r ON r.coin_id = a.coin_id
WHERE a.n >= 2"""


def _screen(where: str, order: str, top: int | None = None, cols: str = SCREEN_COLS) -> str:
    limit = f" WHERE position <= {top}" if top else ""
    return _period(STATS_RANGE) + f""",
s AS (SELECT * FROM per WHERE observation_count >= 2)
SELECT * FROM (
  SELECT {cols}, CAST(row_number() OVER (ORDER BY {order}, coin_id) AS INTEGER) AS position
  FROM s WHERE {where}){limit}"""


SCREEN_UP_PERCENT = _screen("percent_change >= 5", "percent_change DESC", cols=PERIOD_COLS)
SCREEN_DOWN_PERCENT = _screen("percent_change <= -5", "percent_change ASC")
SCREEN_UP_AMOUNT = _screen("dollar_change >= 1.0", "dollar_change DESC")
SCREEN_DOWN_AMOUNT = _screen("dollar_change <= -1.0", "dollar_change ASC")
SCREEN_TOP_GAINERS = _screen("percent_change IS NOT NULL", "percent_change DESC", 25)
SCREEN_TOP_LOSERS = _screen("percent_change IS NOT NULL", "percent_change ASC", 25)
SCREEN_TOP_VOLUME = _screen("avg_volume IS NOT NULL", "avg_volume DESC", 25)
SCREEN_RANK_IMPROVED = _screen("rank_change >= 3", "rank_change DESC")
SCREEN_RANK_DECLINED = _screen("rank_change <= -3", "rank_change ASC")
SCREEN_MOST_VOLATILE = _screen("volatility_percent IS NOT NULL", "volatility_percent DESC", 25)
SCREEN_LEAST_VOLATILE = _screen("volatility_percent IS NOT NULL", "volatility_percent ASC", 25)

SCREEN_FILTERS = _period(STATS_RANGE) + f"""
SELECT {PERIOD_COLS} FROM per
WHERE observation_count >= 2 AND market_cap_usd >= 1e8 AND avg_volume >= 1e6 AND end_rank <= 5000
  AND end_price >= 0.01"""

SCREEN_PAGE = _period(STATS_RANGE) + """
SELECT CAST(row_number() OVER (ORDER BY avg_volume ASC NULLS LAST, coin_id) AS INTEGER) AS page_position,
       coin_id, avg_volume, percent_change
FROM per WHERE observation_count >= 2 AND percent_change >= 5
ORDER BY avg_volume ASC NULLS LAST, coin_id LIMIT 25"""

SCREEN_SUMMARY = _period(STATS_RANGE) + """,
m AS (SELECT * FROM per WHERE observation_count >= 2 AND percent_change >= 5),
big AS (SELECT percent_change, symbol FROM m ORDER BY percent_change DESC, coin_id LIMIT 1),
small AS (SELECT percent_change, symbol FROM m ORDER BY percent_change ASC, coin_id LIMIT 1)
SELECT (SELECT count(*) FROM m) AS match_count, (SELECT avg(percent_change) FROM m) AS mean_percent_change,
       (SELECT percent_change FROM big) AS largest_change, (SELECT symbol FROM big) AS largest_symbol,
       (SELECT percent_change FROM small) AS smallest_change, (SELECT symbol FROM small) AS smallest_symbol,
       (SELECT avg(avg_volume) FROM m) AS mean_avg_volume"""

SCREENER_QUERY = _period(STATS_RANGE) + """,
m AS (SELECT * FROM per WHERE observation_count >= 2 AND market_cap_usd >= 1e8 AND percent_change >= 5)
SELECT CAST(row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS INTEGER) AS position,
       coin_id, symbol, percent_change, avg_volume, market_cap_usd, end_rank, (SELECT count(*) FROM m) AS match_count
FROM m ORDER BY market_cap_usd DESC NULLS LAST, coin_id LIMIT 25"""

SIGNAL_CTE = LIVE_CTE + """,
sig AS (
  SELECT staging_id, coin_id, symbol, price_change_percentage_24h::DOUBLE AS price_change_percentage_24h,
         volume_24h_usd::DOUBLE AS volume_24h_usd, market_cap_usd::DOUBLE AS market_cap_usd,
         volume_24h_usd::DOUBLE / NULLIF((SELECT sum(volume_24h_usd::DOUBLE) FROM live), 0) * 100 AS volume_share_percent
  FROM live
)"""
SIGNAL_COLS = "coin_id, symbol, price_change_percentage_24h, volume_24h_usd, market_cap_usd, volume_share_percent"

MARKET_BREADTH = "WITH " + SIGNAL_CTE + """,
b AS (SELECT count(*) AS coin_count, count(*) FILTER (WHERE price_change_percentage_24h > 0) AS gainers,
             count(*) FILTER (WHERE price_change_percentage_24h < 0) AS losers,
             avg(price_change_percentage_24h) AS mean_change, sum(market_cap_usd) AS total_market_cap,
             sum(volume_24h_usd) AS total_volume FROM sig)
SELECT coin_count, gainers, losers, coin_count - gainers - losers AS unchanged, mean_change, total_market_cap,
       total_volume,
       CASE WHEN mean_change IS NULL OR (gainers = 0 AND losers = 0) THEN 'neutral'
            WHEN sign(mean_change) = sign(gainers - losers)
              THEN CASE WHEN mean_change > 0 THEN 'positive' WHEN mean_change < 0 THEN 'negative' ELSE 'neutral' END
            ELSE 'mixed' END AS direction
FROM b"""

TOP_MOVERS_24H = "WITH " + SIGNAL_CTE + f"""
SELECT * FROM (
  SELECT {SIGNAL_COLS}, 'gainers' AS side,
         CAST(row_number() OVER (ORDER BY price_change_percentage_24h DESC, coin_id, staging_id) AS INTEGER) AS position
  FROM sig WHERE price_change_percentage_24h > 0
  UNION ALL
  SELECT {SIGNAL_COLS}, 'losers',
         CAST(row_number() OVER (ORDER BY price_change_percentage_24h ASC, coin_id, staging_id) AS INTEGER)
  FROM sig WHERE price_change_percentage_24h < 0
) WHERE position <= 5"""

MOST_ACTIVE = "WITH " + SIGNAL_CTE + f"""
SELECT * FROM (
  SELECT {SIGNAL_COLS}, CAST(row_number() OVER (ORDER BY volume_24h_usd DESC, coin_id, staging_id) AS INTEGER) AS position
  FROM sig WHERE volume_24h_usd > 0) WHERE position <= 5"""

POSITIVE_MOMENTUM = "WITH " + SIGNAL_CTE + f"""
SELECT * FROM (
  SELECT {SIGNAL_COLS},
         CAST(row_number() OVER (ORDER BY price_change_percentage_24h DESC, coin_id, staging_id) AS INTEGER) AS position
  FROM sig
  WHERE price_change_percentage_24h > 0
    AND volume_24h_usd >= (SELECT quantile_cont(volume_24h_usd, 0.5) FROM sig WHERE volume_24h_usd IS NOT NULL)
) WHERE position <= 3"""

UNUSUAL_ACTIVITY = "WITH " + SIGNAL_CTE + f"""
SELECT * FROM (
  SELECT {SIGNAL_COLS},
         CAST(row_number() OVER (ORDER BY volume_24h_usd / market_cap_usd DESC, coin_id, staging_id) AS INTEGER) AS position,
         volume_24h_usd / market_cap_usd AS volume_to_cap
  FROM sig
  WHERE market_cap_usd IS NOT NULL AND market_cap_usd <> 0 AND volume_24h_usd IS NOT NULL
    AND volume_24h_usd / market_cap_usd >= 0.5
) WHERE position <= 3"""

AVG_DAILY_MOVEMENT = "WITH " + HISTORY_CTE + """,
pairs AS (
  SELECT coin_id, lag(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS prev, price_usd AS next FROM obs
)
SELECT coin_id,
       avg(abs((next - prev)::DOUBLE / prev::DOUBLE * 100)) FILTER (WHERE prev IS NOT NULL AND prev <> 0) AS avg_daily_movement,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> 0) AS pair_count
FROM pairs GROUP BY coin_id"""

WAREHOUSE_COUNTS = """
SELECT (SELECT count(*) FROM daily_facts) AS daily_rows, (SELECT count(*) FROM intraday_facts) AS intraday_rows,
       (SELECT count(*) FROM coin_versions WHERE is_current) AS current_versions,
       (SELECT count(*) FROM coin_versions WHERE NOT is_current) AS historical_versions,
       (SELECT max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) FROM daily_facts) AS latest_daily_date,
       (SELECT max(observation_timestamp) FROM intraday_facts) AS latest_intraday_at"""

LATEST_RUNS = """
SELECT status, run_id, pipeline_name, started_at, finished_at, error_message FROM pipeline_runs
WHERE status IN ('succeeded', 'failed')
QUALIFY row_number() OVER (PARTITION BY status ORDER BY finished_at DESC NULLS LAST, started_at DESC, run_id DESC) = 1"""

RECENT_FAILURES = f"""
SELECT run_id, pipeline_name, started_at, error_message FROM pipeline_runs
WHERE status = 'failed' AND started_at >= {AS_OF} - INTERVAL 7 DAY"""

DUPLICATE_KEYS = """
SELECT fact_table, duplicate_keys, CASE WHEN duplicate_keys > 0 THEN 'error' ELSE 'healthy' END AS status FROM (
  SELECT 'daily' AS fact_table,
         (SELECT count(*) FROM (SELECT 1 FROM daily_facts GROUP BY date_key, coin_key HAVING count(*) > 1)) AS duplicate_keys
  UNION ALL
  SELECT 'intraday',
         (SELECT count(*) FROM (SELECT 1 FROM intraday_facts GROUP BY coin_key, observation_timestamp HAVING count(*) > 1)))"""

STALE_COINS = """
WITH f AS (SELECT v.coin_id, make_date(d.date_key // 10000, (d.date_key // 100) % 100, d.date_key % 100) AS d
           FROM daily_facts d JOIN coin_versions v ON v.coin_key = d.coin_key),
w AS (SELECT max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS w FROM daily_facts),
last AS (SELECT coin_id, max(d) AS last_date FROM f GROUP BY coin_id)
SELECT c.coin_id, c.symbol, l.last_date, CAST(date_diff('day', l.last_date, w.w) AS INTEGER) AS days_behind
FROM coin_versions c CROSS JOIN w LEFT JOIN last l ON l.coin_id = c.coin_id
WHERE c.is_current AND w.w IS NOT NULL AND (l.last_date IS NULL OR date_diff('day', l.last_date, w.w) > 3)"""

MISSING_DATES = """
WITH l AS (SELECT max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS latest FROM daily_facts)
SELECT CAST(d AS DATE) AS missing_date
FROM l, generate_series(l.latest + 1, DATE '2026-04-02', INTERVAL 1 DAY) t(d)
WHERE l.latest IS NOT NULL"""

RUN_AUDIT = """
SELECT run_id, pipeline_name, status, started_at, finished_at, rows_processed, error_message,
       loaded_at IS NOT NULL AS is_loaded, epoch(finished_at) - epoch(started_at) AS duration_seconds
FROM pipeline_runs"""

PENDING_BATCHES = """
SELECT run_id, started_at, finished_at, CAST(row_number() OVER (ORDER BY run_id) AS INTEGER) AS load_order
FROM pipeline_runs WHERE pipeline_name = 'market_snapshot' AND status = 'succeeded' AND loaded_at IS NULL"""

VALUE_HOLDINGS = "WITH " + LIVE_CTE + """,
prices AS (
  SELECT upper(trim(symbol, ' \t\n\r')) AS symbol, price_usd FROM live
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' \t\n\r'))
                             ORDER BY market_cap_rank NULLS LAST, coin_id, staging_id) = 1
)
SELECT h.id AS holding_id, h.portfolio_id, h.coin_symbol,
       h.quantity::DOUBLE * h.average_buy_price::DOUBLE AS cost_basis, p.price_usd::DOUBLE AS current_price,
       h.quantity::DOUBLE * p.price_usd::DOUBLE AS current_value,
       h.quantity::DOUBLE * p.price_usd::DOUBLE - h.quantity::DOUBLE * h.average_buy_price::DOUBLE AS profit,
       (h.quantity::DOUBLE * p.price_usd::DOUBLE - h.quantity::DOUBLE * h.average_buy_price::DOUBLE)
         / NULLIF(h.quantity::DOUBLE * h.average_buy_price::DOUBLE, 0) * 100 AS profit_percent
FROM portfolio_holdings h LEFT JOIN prices p ON p.symbol = upper(trim(h.coin_symbol, ' \t\n\r'))"""

PORTFOLIO_TOTALS = "WITH v AS (" + VALUE_HOLDINGS + """)
SELECT p.id AS portfolio_id, p.name, count(v.holding_id) AS holding_count,
       coalesce(sum(v.current_value) FILTER (WHERE v.current_price IS NOT NULL), 0) AS total_value,
       coalesce(sum(v.cost_basis) FILTER (WHERE v.current_price IS NOT NULL), 0) AS total_cost,
       coalesce(sum(v.profit) FILTER (WHERE v.current_price IS NOT NULL), 0) AS total_profit,
       coalesce(sum(v.profit) FILTER (WHERE v.current_price IS NOT NULL), 0)
         / NULLIF(coalesce(sum(v.cost_basis) FILTER (WHERE v.current_price IS NOT NULL), 0), 0) * 100 AS profit_percent
FROM portfolios p LEFT JOIN v ON v.portfolio_id = p.id GROUP BY p.id, p.name"""

BACKFILL_PLAN = """
WITH coins AS (SELECT DISTINCT coin_id FROM coin_versions),
present AS (SELECT DISTINCT v.coin_id, make_date(f.date_key // 10000, (f.date_key // 100) % 100, f.date_key % 100) AS d
            FROM daily_facts f JOIN coin_versions v ON v.coin_key = f.coin_key)
SELECT c.coin_id, CAST(t.d AS DATE) AS snapshot_date
FROM coins c, generate_series(DATE '2026-03-01', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.coin_id = c.coin_id AND p.d = CAST(t.d AS DATE))"""

DIM_DATE = """
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', r.started_at) AS DATE) AS full_date FROM pipeline_runs r
  WHERE r.run_id IN (SELECT run_id FROM staged_quotes)
  EXCEPT SELECT make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) FROM daily_facts
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(month(full_date) AS SMALLINT) AS month, CAST(day(full_date) AS SMALLINT) AS day,
       CAST(isodow(full_date) AS SMALLINT) AS day_of_week, CAST(week(full_date) AS SMALLINT) AS week_of_year,
       monthname(full_date) AS month_name, dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM d"""

PRUNE_INTRADAY = f"SELECT * FROM intraday_facts WHERE observation_timestamp >= {AS_OF} - INTERVAL 2 DAY"

INTRADAY_CANDLES = """
WITH points AS (
  SELECT v.coin_id, i.* FROM intraday_facts i JOIN coin_versions v ON v.coin_key = i.coin_key
  QUALIFY row_number() OVER (PARTITION BY v.coin_id, observation_timestamp ORDER BY loaded_at, intraday_key) = 1
), numbered AS (
  SELECT *, date_trunc('hour', observation_timestamp) AS hour_start,
         row_number() OVER (PARTITION BY coin_id, date_trunc('hour', observation_timestamp) ORDER BY observation_timestamp) AS up,
         row_number() OVER (PARTITION BY coin_id, date_trunc('hour', observation_timestamp) ORDER BY observation_timestamp DESC) AS down
  FROM points
)
SELECT coin_id, hour_start, max(price_usd) FILTER (up = 1) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
       max(price_usd) FILTER (down = 1) AS close_price, max(market_cap_usd) FILTER (down = 1) AS market_cap_usd,
       max(volume_24h_usd) FILTER (down = 1) AS volume_24h_usd, count(*) AS point_count
FROM numbered GROUP BY coin_id, hour_start"""

REPAIR_DUPLICATES = """
WITH facts AS (
  SELECT 'daily' AS fact_table, fact_key AS k, coin_key, CAST(date_key AS VARCHAR) AS day, dw_loaded_at AS loaded_at, price_usd FROM daily_facts
  UNION ALL
  SELECT 'intraday', intraday_key, coin_key, CAST(observation_timestamp AS VARCHAR), loaded_at, price_usd FROM intraday_facts
), ranked AS (
  SELECT f.*, v.coin_id, row_number() OVER same AS rn, first_value(k) OVER same AS kept_key, first_value(price_usd) OVER same AS kept_price
  FROM facts f LEFT JOIN coin_versions v ON v.coin_key = f.coin_key
  WINDOW same AS (PARTITION BY fact_table, day, v.coin_id, CASE WHEN v.coin_id IS NULL THEN f.coin_key END ORDER BY loaded_at, k)
)
SELECT fact_table, k AS removed_key, kept_key, coin_id, price_usd <> kept_price AS price_differs FROM ranked WHERE rn > 1"""

RECONCILE_FACTS = """
WITH expected AS (
  SELECT s.coin_id, CAST(strftime(timezone('UTC', r.started_at), '%Y%m%d') AS INTEGER) AS date_key, s.staging_id,
         CAST(round(s.current_price, 8) AS DECIMAL(20,8)) AS price, CAST(round(s.market_cap, 2) AS DECIMAL(24,2)) AS cap,
         CAST(round(s.total_volume, 2) AS DECIMAL(24,2)) AS volume, CAST(round(s.circulating_supply, 8) AS DECIMAL(30,8)) AS supply, s.market_cap_rank AS rank
  FROM staged_quotes s JOIN pipeline_runs r ON r.run_id = s.run_id
  WHERE r.pipeline_name = 'market_snapshot' AND r.status = 'succeeded' AND r.loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.coin_id, CAST(timezone('UTC', r.started_at) AS DATE) ORDER BY s.run_id, s.staging_id) = 1
), stored AS (
  SELECT v.coin_id, f.* FROM daily_facts f JOIN coin_versions v ON v.coin_key = f.coin_key
  QUALIFY row_number() OVER (PARTITION BY v.coin_id, date_key ORDER BY dw_loaded_at, fact_key) = 1
), compared AS (
  SELECT coalesce(e.coin_id, f.coin_id) AS coin_id, coalesce(e.date_key, f.date_key) AS date_key, staging_id, fact_key,
         CASE WHEN staging_id IS NULL OR fact_key IS NULL THEN [] ELSE list_filter([
           CASE WHEN price IS DISTINCT FROM price_usd THEN 'price_usd' END, CASE WHEN cap IS DISTINCT FROM market_cap_usd THEN 'market_cap_usd' END,
           CASE WHEN volume IS DISTINCT FROM volume_24h_usd THEN 'volume_24h_usd' END,
           CASE WHEN supply IS DISTINCT FROM circulating_supply THEN 'circulating_supply' END,
           CASE WHEN rank IS DISTINCT FROM market_cap_rank THEN 'market_cap_rank' END], lambda x: x IS NOT NULL) END AS differing
  FROM expected e FULL JOIN stored f ON f.coin_id = e.coin_id AND f.date_key = e.date_key
)
SELECT coin_id, date_key, CASE WHEN fact_key IS NULL THEN 'missing' WHEN staging_id IS NULL THEN 'unsourced'
       WHEN len(differing) > 0 THEN 'differs' ELSE 'match' END AS outcome, differing, staging_id, fact_key
FROM compared"""

# The first and last price of each coin in the days before and after every date.
SCREEN_BACKTEST = "WITH " + HISTORY_CTE + """,
days AS (
  SELECT CAST(d AS DATE) AS d
  FROM generate_series((SELECT min(snapshot_date) + 7 FROM hist), (SELECT max(snapshot_date) - 7 FROM hist), INTERVAL 1 DAY) t(d)
), moves AS (
  SELECT d, coin_id, o.snapshot_date > d - 8 AND o.snapshot_date <= d AS is_past, o.snapshot_date >= d AND o.snapshot_date < d + 8 AS is_next,
         o.snapshot_date AS day, o.price_usd AS price
  FROM days JOIN obs o ON o.snapshot_date BETWEEN d - 7 AND d + 7
), changes AS (
  SELECT d, coin_id,
         CASE WHEN count(*) FILTER (is_past) >= 2 THEN CAST(arg_max(price, day) FILTER (is_past) - arg_min(price, day) FILTER (is_past) AS DOUBLE)
              / nullif(CAST(arg_min(price, day) FILTER (is_past) AS DOUBLE), 0) * 100 END AS past,
         CASE WHEN count(*) FILTER (is_next) >= 2 THEN CAST(arg_max(price, day) FILTER (is_next) - arg_min(price, day) FILTER (is_next) AS DOUBLE)
              / nullif(CAST(arg_min(price, day) FILTER (is_next) AS DOUBLE), 0) * 100 END AS next
  FROM moves GROUP BY d, coin_id
)
SELECT d AS snapshot_date, count(*) AS coin_count, count(*) FILTER (past >= 5) AS pick_count, count(*) FILTER (past >= 5 AND next > 0) AS picks_risen,
       avg(next) FILTER (past >= 5) AS pick_change, avg(next) AS market_change
FROM changes WHERE past IS NOT NULL AND next IS NOT NULL GROUP BY d"""

UNUSUAL_VOLATILITY = "WITH " + HISTORY_CTE + """,
newest AS (SELECT max(snapshot_date) AS w FROM obs),
spans AS (SELECT coin_id, min(snapshot_date) AS first_date FROM obs GROUP BY coin_id),
dates AS (
  SELECT coin_id, first_date, w, CAST(t.d AS DATE) AS d FROM spans, newest, generate_series(CAST(first_date AS TIMESTAMP), CAST(w AS TIMESTAMP), INTERVAL 1 DAY) t(d)
), ranges AS (
  SELECT s.coin_id, s.d, s.first_date, s.w, CASE WHEN count(*) >= 2 THEN
         CAST(max(price_usd) - min(price_usd) AS DOUBLE) / nullif(CAST(min(price_usd) AS DOUBLE), 0) * 100 END AS v
  FROM dates s JOIN obs o ON o.coin_id = s.coin_id AND o.snapshot_date BETWEEN s.d - 7 AND s.d
  GROUP BY s.coin_id, s.d, s.first_date, s.w
), past AS (SELECT * FROM ranges WHERE v IS NOT NULL AND d >= first_date + 7 AND d <= w - 8)
SELECT c.coin_id, c.v AS current_volatility, median(p.v) AS usual_volatility,
       count(*) FILTER (p.v < c.v) * 100.0::DOUBLE / nullif(count(p.v), 0) AS lower_percent, count(p.v) AS past_count
FROM ranges c LEFT JOIN past p ON p.coin_id = c.coin_id WHERE c.d = c.w AND c.v IS NOT NULL GROUP BY c.coin_id, c.v"""

MARKET_INDEX = "WITH " + HISTORY_CTE + """,
moves AS (
  SELECT *, CAST(lag(price_usd) OVER own AS DOUBLE) AS p, CAST(lag(market_cap_usd) OVER own AS DOUBLE) AS w
  FROM obs WINDOW own AS (PARTITION BY coin_id ORDER BY snapshot_date)
), dates AS (
  SELECT snapshot_date, count(*) AS coin_count, CAST(sum(market_cap_usd) AS DECIMAL(38,2)) AS total_market_cap,
         sum(w * CAST(price_usd AS DOUBLE) / p) FILTER (p > 0 AND w > 0) / sum(w) FILTER (p > 0 AND w > 0) AS ratio,
         max(market_cap_usd) AS top_cap
  FROM moves GROUP BY snapshot_date
), tops AS (
  SELECT o.snapshot_date, min(o.coin_id) AS top_coin_id FROM obs o JOIN dates d ON d.snapshot_date = o.snapshot_date AND d.top_cap = o.market_cap_usd
  GROUP BY o.snapshot_date
)
SELECT d.snapshot_date, coin_count, total_market_cap, 100 * product(coalesce(ratio, 1)) OVER (ORDER BY d.snapshot_date) AS index_value,
       top_coin_id, CAST(top_cap AS DOUBLE) / nullif(CAST(total_market_cap AS DOUBLE), 0) * 100 AS top_share_percent
FROM dates d LEFT JOIN tops t ON t.snapshot_date = d.snapshot_date"""

PORTFOLIO_RISK = "WITH " + LIVE_CTE + ", " + HISTORY_CTE + """,
prices AS (
  SELECT upper(trim(symbol, ' \t\n\r')) AS symbol, coin_id, price_usd FROM live
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' \t\n\r')) ORDER BY market_cap_rank NULLS LAST, coin_id, staging_id) = 1
), held AS (
  SELECT h.portfolio_id, p.coin_id, h.quantity::DOUBLE * p.price_usd::DOUBLE AS v,
         p.price_usd IS NOT NULL AND p.coin_id IN (SELECT coin_id FROM obs) AS modelled
  FROM portfolio_holdings h LEFT JOIN prices p ON p.symbol = upper(trim(h.coin_symbol, ' \t\n\r'))
), days AS (
  SELECT CAST(t.d AS DATE) AS d FROM generate_series((SELECT min(snapshot_date) + 1 FROM obs), (SELECT max(snapshot_date) FROM obs), INTERVAL 1 DAY) t(d)
), moves AS (
  SELECT d, coin_id, (SELECT arg_max(price_usd, snapshot_date) FROM obs o WHERE o.coin_id = c.coin_id AND o.snapshot_date <= d) AS now,
         (SELECT arg_max(price_usd, snapshot_date) FROM obs o WHERE o.coin_id = c.coin_id AND o.snapshot_date < d) AS before
  FROM days, (SELECT DISTINCT coin_id FROM held WHERE modelled) c
), losses AS (
  SELECT h.portfolio_id, d, -sum(CASE WHEN before <> 0 AND now <> before THEN v * (now::DOUBLE / before::DOUBLE - 1) ELSE 0 END) AS loss
  FROM held h JOIN moves m ON m.coin_id = h.coin_id WHERE h.modelled GROUP BY h.portfolio_id, d
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC, d) AS rn, count(*) OVER (PARTITION BY portfolio_id) // 20 + 1 AS k FROM losses
)
SELECT p.id AS portfolio_id, coalesce((SELECT sum(v) FROM held h WHERE h.portfolio_id = p.id AND modelled), 0) AS portfolio_value,
       min(loss) AS value_at_risk, avg(loss) AS expected_shortfall, max(loss) AS worst_loss, arg_min(d, rn) AS worst_date,
       (SELECT count(*) FROM held h WHERE h.portfolio_id = p.id AND modelled IS NOT TRUE) AS unmodelled_holdings
FROM portfolios p LEFT JOIN ranked r ON r.portfolio_id = p.id AND rn <= k GROUP BY p.id"""

# Query name -> reference SQL.
ORACLE_SQL = {
    "market_history": MARKET_HISTORY,
    "market_intraday": MARKET_INTRADAY,
    "latest_snapshot": LATEST_SNAPSHOT,
    "market_overview": MARKET_OVERVIEW,
    "top_market_cap": TOP_MARKET_CAP,
    "top_volume": TOP_VOLUME,
    "live_market": LIVE_MARKET,
    "live_overview": LIVE_OVERVIEW,
    "live_top": LIVE_TOP,
    "symbol_prices": SYMBOL_PRICES,
    "symbol_status": SYMBOL_STATUS,
    "coin_history": COIN_HISTORY,
    "coin_intraday": COIN_INTRADAY,
    "coin_search": COIN_SEARCH,
    "coin_search_terms": COIN_SEARCH_TERMS,
    "daily_close_history": DAILY_CLOSE_HISTORY,
    "history_summary": HISTORY_SUMMARY,
    "intraday_summary": INTRADAY_SUMMARY,
    "daily_movers": DAILY_MOVERS,
    "intraday_movers": INTRADAY_MOVERS,
    "leaderboard": LEADERBOARD,
    "leader_highlights": LEADER_HIGHLIGHTS,
    "history_coverage": HISTORY_COVERAGE,
    "intraday_count_today": INTRADAY_COUNT_TODAY,
    "period_stats": PERIOD_STATS,
    "screen_filters": SCREEN_FILTERS,
    "screen_up_percent": SCREEN_UP_PERCENT,
    "screen_down_percent": SCREEN_DOWN_PERCENT,
    "screen_up_amount": SCREEN_UP_AMOUNT,
    "screen_down_amount": SCREEN_DOWN_AMOUNT,
    "screen_top_gainers": SCREEN_TOP_GAINERS,
    "screen_top_losers": SCREEN_TOP_LOSERS,
    "screen_top_volume": SCREEN_TOP_VOLUME,
    "screen_rank_improved": SCREEN_RANK_IMPROVED,
    "screen_rank_declined": SCREEN_RANK_DECLINED,
    "screen_most_volatile": SCREEN_MOST_VOLATILE,
    "screen_least_volatile": SCREEN_LEAST_VOLATILE,
    "screen_page": SCREEN_PAGE,
    "screen_summary": SCREEN_SUMMARY,
    "screener_query": SCREENER_QUERY,
    "market_breadth": MARKET_BREADTH,
    "top_movers_24h": TOP_MOVERS_24H,
    "most_active": MOST_ACTIVE,
    "positive_momentum": POSITIVE_MOMENTUM,
    "unusual_activity": UNUSUAL_ACTIVITY,
    "avg_daily_movement": AVG_DAILY_MOVEMENT,
    "warehouse_counts": WAREHOUSE_COUNTS,
    "latest_runs": LATEST_RUNS,
    "recent_failures": RECENT_FAILURES,
    "duplicate_keys": DUPLICATE_KEYS,
    "stale_coins": STALE_COINS,
    "missing_dates": MISSING_DATES,
    "run_audit": RUN_AUDIT,
    "pending_batches": PENDING_BATCHES,
    "value_holdings": VALUE_HOLDINGS,
    "portfolio_totals": PORTFOLIO_TOTALS,
    "backfill_plan": BACKFILL_PLAN,
    "dim_date": DIM_DATE,
    "prune_intraday": PRUNE_INTRADAY,
    "portfolio_risk": PORTFOLIO_RISK,
    "intraday_candles": INTRADAY_CANDLES,
    "repair_duplicates": REPAIR_DUPLICATES,
    "reconcile_facts": RECONCILE_FACTS,
    "screen_backtest": SCREEN_BACKTEST,
    "unusual_volatility": UNUSUAL_VOLATILITY,
    "market_index": MARKET_INDEX,
}
