import os

from tickvault.sources import storage


def test_folder_checks(spark, tmp_path):
    full = str(tmp_path / "full.parquet")
    empty = str(tmp_path / "empty.parquet")
    spark.range(3).write.parquet(full)
    spark.range(0).write.parquet(empty)
    missing = str(tmp_path / "missing")
    assert storage.exists(spark, full) and storage.is_dir(spark, full)
    assert not storage.exists(spark, missing) and not storage.is_dir(spark, missing)
    assert storage.list_names(spark, missing) == []
    assert "_SUCCESS" in storage.list_names(spark, full)
    assert storage.has_rows(spark, full)
    assert not storage.has_rows(spark, missing)
    a_file = os.path.join(full, "_SUCCESS")
    assert storage.exists(spark, a_file) and not storage.is_dir(spark, a_file)
    assert storage.list_names(spark, a_file) == []
    # A folder written from an empty frame holds one schema-only file in Spark 4; it reads back empty.
    assert spark.read.parquet(empty).count() == 0
