"""The run log: who wrote what to a warehouse folder, and whether it counts.

Parquet has no transactions. A job therefore writes its rows under an id of its
own (``<table>.runs.parquet/write_id=...``), and they count only once the log says
that the job succeeded. The log is append-only: each entry is one small file that
appears at once, so all runs and all tables of a job change together.

A job opens its runs as ``running`` and closes each once, as ``succeeded`` or
``failed``. A run that a crash left open is closed as failed by the next job on
the folder; rows of such a run are never read, and a rerun writes new ones. One
job at a time may write to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.metrics import ts_lit
from tickvault.sources import storage

EVENTS = (
    "seq bigint, run_id bigint, pipeline_name string, status string, at timestamp, rows_processed int, "
    "error_message string, loaded_at timestamp, write_id string"
)
INTERRUPTED = "interrupted: the job ended without a result"


def log_path(folder: str) -> str:
    return f"{folder}/run_events.parquet"


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """All log entries of a warehouse folder; none when no job has written to it."""
    if not storage.has_rows(spark, log_path(folder)):
        return spark.createDataFrame([], EVENTS)
    return spark.read.schema(EVENTS).parquet(log_path(folder))


def committed_writes(events: DataFrame) -> list[str]:
    """Ids of the writes that count, oldest first: one for each job that ended."""
    rows = events.where("write_id is not null and status <> 'running'").groupBy("write_id").agg(F.min("seq").alias("seq"))
    return [r.write_id for r in rows.orderBy("seq").collect()]


def current_runs(stored: DataFrame, events: DataFrame) -> DataFrame:
    """``stored`` run audit rows brought up to date with the log: the state of each run after its last entry.

    An entry ``loaded`` only marks a snapshot run as loaded into the warehouse; staging more rows for it clears the mark.
    """
    step = F.col("status").isin("running", "succeeded", "failed")
    last = events.groupBy("run_id").agg(
        F.max_by("pipeline_name", "seq").alias("_pipeline"),
        F.min(F.when(F.col("status") == "running", F.col("at"))).alias("_opened"),
        F.max_by(F.struct("status", "at", "rows_processed", "error_message"), F.when(step, F.col("seq"))).alias("_step"),
        F.max_by("loaded_at", "seq").alias("_loaded"))
    moved, closed = F.col("_step").isNotNull(), F.col("_step.status") != "running"

    def now(name: str, value: Column) -> Column:
        return F.when(moved, value).otherwise(F.col(name)).alias(name)

    return stored.join(last, "run_id", "full_outer").select(
        "run_id", F.coalesce("pipeline_name", "_pipeline").alias("pipeline_name"),
        F.coalesce("started_at", "_opened", "_step.at").alias("started_at"),
        now("finished_at", F.when(closed, F.greatest("_step.at", F.coalesce("started_at", "_opened", "_step.at")))),
        now("status", F.col("_step.status")), now("rows_processed", F.col("_step.rows_processed")),
        now("error_message", F.col("_step.error_message")),
        F.when(F.col("_loaded").isNotNull(), F.col("_loaded")).when(~moved, F.col("loaded_at")).alias("loaded_at"))


class RunLog:
    """Appends entries to the log of one warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.seq = read_events(spark, folder).agg(F.max("seq")).first()[0] or 0

    def append(self, entries: DataFrame) -> None:
        """Add ``entries`` (run_id, pipeline_name, status, at and, where given, the other columns) as one file."""
        self.seq += 1
        given = {c: F.col(c) for c in entries.columns} | {"seq": F.lit(self.seq)}
        row = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in (part.split(" ") for part in EVENTS.split(", "))]
        entries.select(*row).coalesce(1).write.mode("append").parquet(log_path(self.folder))

    def close_interrupted(self, at) -> None:
        """Close the runs that an earlier job left open."""
        last = read_events(self.spark, self.folder).where("status <> 'loaded'").groupBy("run_id").agg(
            F.max_by("status", "seq").alias("status"), F.max_by("pipeline_name", "seq").alias("pipeline_name"), F.max("at").alias("at"))
        left = last.where("status = 'running'")
        if not left.isEmpty():
            self.append(left.select("run_id", "pipeline_name", F.lit("failed").alias("status"), F.greatest("at", ts_lit(at)).alias("at"),
                                    F.lit(INTERRUPTED).alias("error_message")))


class Job:
    """What a job may do while its runs are open: read the warehouse as it was, and write rows that do not count yet."""

    def __init__(self, warehouse, folder: str, write_id: str, run_id: int | None):
        self.warehouse, self.folder, self.write_id, self.run_id = warehouse, folder, write_id, run_id

    def write(self, table: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` of ``table`` and return them as written."""
        path = f"{runs_path(self.folder, table)}/write_id={self.write_id}"
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def runs_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.runs.parquet"


def run_job(warehouse_of: Callable, spark: SparkSession, out: str, pipeline: str, at, work: Callable[[Job], DataFrame],
            runs: Callable[[object], DataFrame] | None = None):
    """Run ``work`` between the opening and the closing of its runs.

    ``warehouse_of`` gives the warehouse as it is now. ``runs`` picks the runs to
    open from it (run_id, at); without it the job opens one run with the next free
    number. ``work`` returns log entries that close every run opened, and may add
    entries for others. If it fails, every run opened is closed as failed, what it
    wrote does not count, and the error is raised again.
    """
    log = RunLog(spark, out)
    log.close_interrupted(at)
    warehouse = warehouse_of()
    run_id = None
    if runs is None:
        run_id = (warehouse.pipeline_runs.agg(F.max("run_id")).first()[0] or 0) + 1
        opened = spark.createDataFrame([(run_id,)], "run_id bigint").withColumn("at", ts_lit(at))
    else:
        opened = runs(warehouse)
        if opened.isEmpty():
            return warehouse
    opened = opened.select("run_id", F.lit(pipeline).alias("pipeline_name"), "at")
    log.append(opened.withColumn("status", F.lit("running")))
    mine = log.seq
    write_id = f"{mine:012d}-{uuid.uuid4().hex[:12]}"
    try:
        log.append(work(Job(warehouse, out, write_id, run_id)).withColumn("write_id", F.lit(write_id)))
    except Exception as error:
        left = read_events(spark, out).where(F.col("seq") == mine)
        log.append(left.select("run_id", "pipeline_name", F.lit("failed").alias("status"), F.greatest("at", ts_lit(at)).alias("at"),
                               F.lit(f"{type(error).__name__}: {error}"[:2000]).alias("error_message")))
        raise
    return warehouse_of()
