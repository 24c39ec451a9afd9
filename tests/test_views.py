import os

from tickvault.operators import views as V

LIVE = "staging_id bigint, coin_id string, symbol string, name string, market_cap_rank int"


def _by_term(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.term, []).append((r.position, r.staging_id, r.coin_id))
    return {t: sorted(v) for t, v in out.items()}


def _single(live, term):
    return sorted((r.position, r.staging_id, r.coin_id) for r in V.coin_search(live, term).collect())


def test_terms_equal_single_searches(spark):
    rows = [
        (1, "kava", "kav", "Kava", 3), (2, "akash", "akt", "Akash Network", None), (3, "solvane", "svn", "Solvane", 1),
        (4, "omega", "omg", "Ωmega Kaoss 币", None), (5, "kava", "kav", "Kava", 3),   # the same coin twice in a run
        (6, "plain", "pln", "Plain", 2),
    ]
    live = spark.createDataFrame(rows, LIVE)
    terms = [" Ka ", "KA", "sv", "币", "", "nothing"]
    got = _by_term(V.coin_search_terms(live, terms))
    assert set(got) == {"ka", "sv", "币", ""}           # "KA" and " Ka " are one term; no match gives no rows
    for term in ("ka", "sv", "币", ""):
        assert got[term] == _single(live, term)
    assert V.coin_search_terms(live, []).count() == 0


def test_terms_on_tables(spark, data_dir):
    from tickvault.plans import analytics

    wh = analytics._wh(spark, os.path.join(data_dir, "sf0.01"))
    live = analytics._live(wh)
    got = _by_term(V.coin_search_terms(live, analytics.SEARCH_TERMS))
    for term in {t.strip().lower() for t in analytics.SEARCH_TERMS}:
        assert got.get(term, []) == _single(live, term)
