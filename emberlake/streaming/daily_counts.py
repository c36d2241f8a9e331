"""Streaming count of rows per incident day and battalion, as the latest complete runs define them.

A day's count can only be known once a fetch run has read the whole day, and a later complete
run (a backfill) replaces it. Each micro-batch therefore:

1. appends its pages, parsed, to a page log table in the work folder, partitioned by request day and
   batch id — a replayed batch overwrites its own partitions, so a restart from the
   checkpoint never logs a page twice;
2. finds, for the request days the batch touched, the latest complete run, from the small columns
   of the log (pages sharing a page id count once);
3. where that run is new or gained pages, counts its records and overwrites the day in the counts
   table. Each counted day also gets a marker row that names the run, so unchanged days are not
   counted again, and a day whose latest complete run holds no records is emptied. So is a day that has
   no complete run any more, because a later page holds records where its run had ended.

The counts table is the result; all state lives in written tables and the stream checkpoint,
both under the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.sources import page_log
from emberlake.sources.lake import path_exists
from emberlake.streaming.page_stream import page_stream

COUNTS_SCHEMA = "incident_day date, battalion string, rows bigint, is_marker boolean, run_id bigint, pages bigint"


def day_counts(pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows per request day and battalion of ``runs``, plus day markers.

    The default is each day's latest complete run.
    """
    parsed = page_log.parse_once(pages)
    runs = page_log.latest_complete_runs(parsed) if runs is None else runs
    records = page_log.records_of(parsed, runs)
    on_day = records.where(F.col("incident_date").startswith(F.col("request_day")))
    counts = (on_day.groupBy(F.col("request_day").try_cast("date").alias("incident_day"), "battalion")
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("is_marker", F.lit(False)))
    markers = runs.select(F.col("request_day").try_cast("date").alias("incident_day"),
                          F.lit(0).cast("bigint").alias("rows"), F.lit(True).alias("is_marker"), "run_id", "pages")
    return counts.unionByName(markers, allowMissingColumns=True).where(F.col("incident_day").isNotNull())


class DailyCountsBatch:
    """The foreachBatch step: log the batch's pages, then refresh the days whose run changed."""

    def __init__(self, log_path: str, counts_path: str):
        self.log_path = log_path
        self.counts_path = counts_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = page_log.parsed_rows(batch).withColumns({
            "row": F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id()),
            "batch_id": F.lit(batch_id).cast("bigint")})
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("request_day", "batch_id").parquet(self.log_path))
        days = [r[0] for r in batch.select("request_day").distinct().collect()]
        if not days:
            return
        logged = spark.read.schema(parsed.schema).parquet(self.log_path).where(F.col("request_day").isin(days))
        latest = page_log.latest_complete_runs(logged)
        lost = []
        if path_exists(spark, self.counts_path):
            counted = spark.read.schema(COUNTS_SCHEMA).parquet(self.counts_path).where("is_marker and run_id is not null")
            complete = latest.select(F.col("request_day").try_cast("date").alias("incident_day"))
            touched = counted.where(F.col("incident_day").cast("string").isin(days))
            lost = touched.join(complete, "incident_day", "left_anti").select("incident_day").collect()
            latest = latest.join(counted.select("run_id", "pages"), ["run_id", "pages"], "left_anti")
        # At most one run for each day of the batch; the counts table is not read while it is written.
        changed = [r.run_id for r in latest.select("run_id").collect()]
        if not changed and not lost:
            return
        runs = page_log.latest_complete_runs(logged).where(F.col("run_id").isin(changed))
        emptied = spark.createDataFrame([(r[0], None, 0, True, None, None) for r in lost], COUNTS_SCHEMA)
        (day_counts(logged, runs).unionByName(emptied).repartition("incident_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("incident_day")
         .parquet(self.counts_path))


def run_daily_counts(spark: SparkSession, source_path: str, work_dir: str,
                     files_per_trigger: int = 16) -> DataFrame:
    """Process every page under ``source_path`` not yet seen by the checkpoint in ``work_dir``.

    Stopping and calling again with the same ``work_dir`` resumes from the checkpoint.
    Returns the current counts: one row per incident day and battalion with rows > 0.
    """
    log_path, counts_path = f"{work_dir}/page_log", f"{work_dir}/counts"
    query = (page_stream(spark, source_path, files_per_trigger).writeStream
             .foreachBatch(DailyCountsBatch(log_path, counts_path))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_counts(spark, counts_path)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts table without its day markers."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "incident_day date, battalion string, rows bigint")
    return (spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
            .where(~F.col("is_marker") & (F.col("rows") > 0))
            .select("incident_day", "battalion", "rows"))
