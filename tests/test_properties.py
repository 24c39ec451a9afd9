"""Results must not depend on how many partitions Spark uses."""

import pytest

from tickvault.plans import analytics

QUERIES = ["period_stats", "latest_snapshot", "screen_up_percent", "intraday_movers", "settle_orders", "positions"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_for_any_partition_count(spark, data_dir, name):
    base = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = getattr(analytics, name)(spark, base)
            results.append(sorted(tuple(str(v) for v in r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
