"""tickvault: a Spark-native warehouse and analytics engine for digital-asset quotes.

Landed vendor payloads are parsed and validated, staged, versioned into a type-2
coin dimension and loaded into daily and intraday fact tables. On top of those
tables the library computes market views, period statistics, a coin screener,
live market signals, portfolio and trade-ledger valuation, risk scores, data
quality reports and model-commentary tables. Every operator is a function from
DataFrames (plus explicit parameters such as ``as_of``) to a lazy DataFrame, so
one plan covers all coins, portfolios and accounts at once.
"""

__version__ = "0.1.0"
