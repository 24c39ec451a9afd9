from tickvault.operators import commentary as C

RESP = "response_id bigint, kind string, subject_id string, text string"


def test_parse_insights(spark):
    # Made-up model replies for the test.
    market = '{"market_overview": ["a", "b", "c", "d"], "what_stands_out": [], "risk_and_caution": ["r"]}'
    rows = [
        (1, "market", "market", "```json\n" + market + "\n```"),
        (2, "market", "market", market),
        (3, "market", "market", "Markets move."),
        (4, "market", "market", '{"market_overview": "text", "what_stands_out": [], "risk_and_caution": []}'),
        (5, "market", "market", "Here it is: " + market),
        (6, "coin", "x", market),
        (7, "market", "market", '{"market_overview": [1, 2], "what_stands_out": [], "risk_and_caution": []}'),
    ]
    got = {r.response_id: r for r in C.parse_insights(spark.createDataFrame(rows, RESP)).collect()}
    assert got[1].valid and got[1].sections["market_overview"] == ["a", "b", "c"]
    assert got[2].valid and got[2].sections["what_stands_out"] == []
    assert [got[i].valid for i in (3, 4, 5, 6, 7)] == [False] * 5
    assert got[3].sections is None


def test_account_bullets_follow_the_figures(spark):
    review = spark.createDataFrame(
        [(1, 12.5, 80, 3), (2, -4.0, None, 0)], "account_id bigint, return_percent double, health_score int, position_count bigint")
    extremes = spark.createDataFrame(
        [(1, 2.0, "ABC", 3), (2, 100.0, None, 0)], "account_id bigint, cash_percent double, largest_symbol string, position_count bigint")
    got = {r.subject_id: r.sections for r in C.account_fallback(review, extremes).collect()}
    assert got["1"]["strengths"] == ["Equity has grown by 12.50% since the account was opened."]
    assert got["1"]["weaknesses"] == ["Only 2.0% of equity is cash."]
    assert got["1"]["interesting_observations"] == ["Open positions: 3, the largest of them ABC."]
    assert got["2"]["weaknesses"] == ["Equity has shrunk by 4.00% since the account was opened."]
    assert got["2"]["interesting_observations"] == got["2"]["risk_factors"] == []
