"""Which stations have incidents open, kept current while fetched pages arrive.

The stream's state holds the latest record of every id, so pages may come in any order and more than once.
Each micro-batch hands on the ids that changed. The open records among them replace those of the last
snapshot; snapshots take turns between two folders, so that a batch that is run again after a failure
starts from the same one. Only open records are written, beside a marker row that names the batch, and a
station leaves the list with its last one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.dates import wall_clock
from emberlake.functions.text import clean_station_area
from emberlake.operators.transforms import conform
from emberlake.sources.lake import path_exists
from emberlake.sources.page_log import ELEMENTS, parsed_rows
from emberlake.sources.schema import raw_schema
from emberlake.streaming.page_stream import page_stream

FIELDS = ("id", "incident_number", "station_area", "alarm_dttm", "close_dttm")
OPEN_RECORDS = "id string, station_area string, incident_number string, alarm timestamp_ntz, batch_id bigint"


def latest_records(pages: DataFrame) -> DataFrame:
    """Per id the record fetched last, as ``latest``; of those fetched together one that is not open."""
    record = conform(F.col("record"), T.StructType([raw_schema()[name] for name in FIELDS]))
    rows = (parsed_rows(pages).where("parseable").select("fetched_at", F.explode(ELEMENTS).alias("record"))
            .where(F.json_object_keys("record").isNotNull()).select("fetched_at", record.alias("r")).where("r.id is not null"))
    alarm, close = wall_clock(F.col("r.alarm_dttm")), wall_clock(F.col("r.close_dttm"))
    latest = F.struct("fetched_at", (alarm.isNull() | close.isNotNull()).alias("over"),
                      clean_station_area(F.col("r.station_area")).alias("station_area"), "r.incident_number", alarm.alias("alarm"))
    return rows.groupBy("r.id").agg(F.max(latest).alias("latest"))


class OpenRecords:
    """The foreachBatch step: the next snapshot is the last one with the changed ids replaced."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark, last = changed.sparkSession, f"{self.folder}/{(batch_id + 1) % 2}"
        now_open = changed.where("not latest.over").select("id", "latest.station_area", "latest.incident_number", "latest.alarm")
        if path_exists(spark, last):
            before = spark.read.schema(OPEN_RECORDS).parquet(last).where("id is not null").drop("batch_id")
            now_open = before.join(changed.select("id"), "id", "left_anti").union(now_open)
        marker = spark.createDataFrame([(None, None, None, None)], now_open.schema)
        (now_open.union(marker).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{self.folder}/{batch_id % 2}"))


def run_station_state(spark: SparkSession, sources: Sequence[str], work_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Read every page under ``sources`` that the checkpoint in ``work_dir`` has not seen; return the stations.

    Stopping and calling again with the same ``work_dir`` goes on from there.
    """
    pages = reduce(DataFrame.union, [page_stream(spark, source, files_per_trigger) for source in sources])
    (latest_records(pages).writeStream.outputMode("update").foreachBatch(OpenRecords(f"{work_dir}/open"))
     .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return read_stations(spark, f"{work_dir}/open")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each station area with open records: distinct incidents open, and the earliest alarm."""
    snapshots = [spark.read.schema(OPEN_RECORDS).parquet(path) for path in (f"{folder}/0", f"{folder}/1") if path_exists(spark, path)]
    rows = reduce(DataFrame.union, snapshots, spark.createDataFrame([], OPEN_RECORDS))
    current = rows.agg(F.max("batch_id")).first()[0]
    return (rows.where((F.col("batch_id") == current) & F.col("station_area").isNotNull()).groupBy("station_area")
            .agg(F.count_distinct("incident_number").alias("open_incidents"), F.min("alarm").alias("oldest_alarm")))
