"""What repeated fetches of the same day tell: versions of records, and how late records arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.transforms import row_digest
from emberlake.sources import page_log


def complete_runs(logs: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The complete runs of several page logs, and the parsed pages.

    Page and run ids of different logs are unrelated, so each is kept with its log's number; a run is
    also told by its day and page limit.
    """
    tagged = [log.withColumns({
        "run_id": F.struct(F.lit(i).alias("log"), "run_id", "request_day", "page_limit"),
        "page_id": F.struct(F.lit(i).alias("log"), "page_id")}) for i, log in enumerate(logs)]
    parsed = page_log.parse_once(reduce(DataFrame.unionByName, tagged))
    return page_log.run_status(parsed).where("complete").select("run_id", "request_day", "first_fetched_at"), parsed


def record_versions(logs: Sequence[DataFrame]) -> DataFrame:
    """Each version of a record that complete runs of its day showed, and from when to when.

    A version lasts over consecutive runs with the same content; a run without the record ends it.
    """
    runs, parsed = complete_runs(logs)
    in_day = Window.partitionBy("request_day").orderBy("first_fetched_at", "run_id")
    order = runs.select("run_id", F.row_number().over(in_day).alias("nth"), F.col("first_fetched_at").alias("start"),
                        F.lead("first_fetched_at").over(in_day).alias("next_start"))
    records = page_log.records_of(parsed, runs).where(
        F.col("id").isNotNull() & F.col("incident_date").startswith(F.col("request_day")))
    contents = (records.groupBy("run_id", "request_day", "id")
                .agg(F.array_sort(F.collect_set(row_digest())).alias("content")).join(order, "run_id"))
    of_record = Window.partitionBy("request_day", "id").orderBy("nth")
    goes_on = (F.lag("nth").over(of_record) == F.col("nth") - 1) & (F.lag("content").over(of_record) == F.col("content"))
    return (contents.withColumn("is_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("version", F.sum("is_new").over(of_record).cast("int"))
            .groupBy("request_day", "id", "version")
            .agg(F.min("start").alias("valid_from"), F.max_by(F.struct("next_start"), "nth")["next_start"].alias("valid_to")))


def expected_final_counts(logs: Sequence[DataFrame]) -> DataFrame:
    """Incidents seen so far for each fetched day, and how many it will have when late ones are in.

    Days fetched more than once show how much a day still grows at each age. New incidents between two
    fetches count as evenly spread over the days between. A day's count is multiplied by the growth
    of all ages that it has yet to reach; ages that no day was watched through count as no growth.
    """
    runs, parsed = complete_runs(logs)
    day = F.col("request_day").try_cast("date")
    runs = runs.withColumn("age", F.datediff("first_fetched_at", day)).where("age >= 0")
    seen = (page_log.records_of(parsed, runs)
            .where(F.col("incident_number").isNotNull() & F.col("incident_date").startswith(F.col("request_day")))
            .join(runs.select("run_id", "age"), "run_id")
            .groupBy("request_day", "incident_number").agg(F.min("age").alias("age")))
    in_day = Window.partitionBy("request_day").orderBy("age")
    # One row per day and age at which it was fetched, with the incidents known by then.
    known = (seen.select("request_day", "age", F.lit(1).alias("new"))
             .unionByName(runs.select("request_day", "age", F.lit(0).alias("new")))
             .groupBy("request_day", "age").agg(F.sum("new").alias("new"))
             .withColumn("incidents", F.sum("new").over(in_day))
             .withColumn("next_age", F.lead("age").over(in_day))
             .withColumn("next_new", F.lead("new").over(in_day)))
    step = F.explode(F.sequence(F.col("age"), F.col("next_age") - 1)).alias("step")
    a_day = F.col("next_new") / (F.col("next_age") - F.col("age"))
    steps = (known.where("next_age IS NOT NULL").select("age", "incidents", a_day.alias("a_day"), step)
             .groupBy("step").agg(F.sum("a_day").alias("new"),
                                  F.sum(F.col("incidents") + F.col("a_day") * (F.col("step") - F.col("age"))).alias("before")))
    growth = F.when(F.col("before") > 0, F.log1p(F.col("new") / F.col("before"))).otherwise(0.0)
    latest = known.where("next_age IS NULL").select("request_day", "age", "incidents", F.lit(0.0).alias("growth"))
    ahead = steps.select(F.lit(None).cast("string").alias("request_day"), F.col("step").alias("age"),
                         F.lit(None).cast("bigint").alias("incidents"), growth.alias("growth"))
    # A row a day and a row an age: summed from the oldest age down, each day meets the growth ahead of it.
    older = Window.partitionBy(F.lit(1)).orderBy(F.desc("age"))
    return (latest.unionByName(ahead).withColumn("factor", F.exp(F.sum("growth").over(older)))
            .where("request_day IS NOT NULL")
            .select("request_day", F.col("age").alias("age_days"), "incidents",
                    (F.col("incidents") * F.col("factor")).alias("expected_incidents")))
