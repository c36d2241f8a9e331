"""Reports over the stored copy, each a job of ``(spark, tables_dir)``.

``tables_dir`` holds ``lake_incidents.parquet`` (and ``fire_stations.parquet`` where a report
needs the station dimension). Each job reads only the columns it uses; Parquet column pruning
and filter pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import incidents as ops
from emberlake.operators import durations, places, siting, staffing
from emberlake.operators import summarize as summ
from emberlake.plans.tables import fire_stations, source_rows, stored_rows
from emberlake.sources.lake import write_table

# The example report's range and grain: November and December 2023, by month.
REPORT_FIRST_DAY = "2023-11-01"
REPORT_LAST_DAY = "2023-12-31"
REPORT_GRAIN = "month"


def by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and measures per period at every grain (day, ISO week, month, quarter, year)."""
    return summ.by_period(stored_rows(spark, tables_dir))


def by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and measures per neighborhood and per supervisor district."""
    return summ.by_district(stored_rows(spark, tables_dir))


def by_battalion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and measures per battalion."""
    return summ.by_battalion(stored_rows(spark, tables_dir))


def dimension_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All subtotals of month × neighborhood district × battalion, through a registered view."""
    return summ.dimension_cube(spark, stored_rows(spark, tables_dir))


def period_report(spark: SparkSession, tables_dir: str, first_day: str = REPORT_FIRST_DAY,
                  last_day: str = REPORT_LAST_DAY, grain: str = REPORT_GRAIN) -> DataFrame:
    """The example report: rows and measures per month, district and battalion in a day range."""
    return summ.period_report(stored_rows(spark, tables_dir), first_day, last_day, grain)


# An example of the analyst SQL the registered view answers: yearly rows per district and
# battalion with district and city totals.
AD_HOC_EXAMPLE_SQL = """
SELECT year(incident_day) AS year, neighborhood_district, battalion,
       CAST(grouping_id() AS INT) AS grouping_id,
       COUNT(*) AS rows,
       CAST(COALESCE(SUM(suppression_units), 0) AS BIGINT) AS suppression_units,
       CAST(COALESCE(SUM(civilian_injuries), 0) AS BIGINT) AS civilian_injuries
FROM stored_incidents
GROUP BY GROUPING SETS ((year(incident_day), neighborhood_district, battalion),
                        (year(incident_day), neighborhood_district),
                        (year(incident_day)))
"""


def register_stored_table(spark: SparkSession, stored: DataFrame, view: str = "stored_incidents") -> str:
    """Register the stored table as a temporary view for analysts' own SQL."""
    stored.createOrReplaceTempView(view)
    return view


def ad_hoc_dimension_sql(spark: SparkSession, tables_dir: str, sql: str = AD_HOC_EXAMPLE_SQL) -> DataFrame:
    """Run analyst SQL over the stored table, registered as the view ``stored_incidents``."""
    register_stored_table(spark, stored_rows(spark, tables_dir))
    return spark.sql(sql)


def approx_distinct_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct incidents per month and neighborhood district."""
    return ops.approx_distinct_incidents(stored_rows(spark, tables_dir))


def approx_response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 response minutes per battalion."""
    return ops.approx_response_percentiles(stored_rows(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose city-wide count is more than three deviations from the previous four weeks."""
    return ops.daily_count_anomalies(stored_rows(spark, tables_dir))


def battalion_rank_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battalions dense-ranked by stored rows within each month."""
    return ops.battalion_rank_monthly(stored_rows(spark, tables_dir))


def district_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's share of the month's stored rows."""
    return ops.district_share_monthly(stored_rows(spark, tables_dir))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows per district with the change from the month before."""
    return ops.month_over_month(stored_rows(spark, tables_dir))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly rows per battalion with the relative change from the year before."""
    return ops.year_over_year(stored_rows(spark, tables_dir))


def rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows per district with a trailing seven-calendar-day total."""
    return ops.rolling_7day(stored_rows(spark, tables_dir))


def hourly_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows by weekday and hour of the alarm."""
    return ops.hourly_weekday_profile(stored_rows(spark, tables_dir))


def unit_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apparatus hours committed per battalion and month."""
    return ops.unit_hours(stored_rows(spark, tables_dir))


def district_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per supervisor and neighborhood district pair."""
    return ops.district_crosswalk(stored_rows(spark, tables_dir))


def response_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact response-time mean and nearest-rank percentiles per battalion and year."""
    return ops.response_time_stats(stored_rows(spark, tables_dir))


def incident_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from alarm to close per primary situation."""
    return ops.incident_duration_stats(stored_rows(spark, tables_dir))


def top_situations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent primary situations per district."""
    return ops.top_situations(stored_rows(spark, tables_dir))


def repeat_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty places with the most distinct incidents."""
    return ops.repeat_addresses(stored_rows(spark, tables_dir))


def incident_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of incidents at one place within an hour of each other."""
    return ops.incident_chains(stored_rows(spark, tables_dir))


def casualty_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatalities and injuries per year and district."""
    return ops.casualty_summary(stored_rows(spark, tables_dir))


def multi_alarm_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalated incidents per year."""
    return ops.multi_alarm_fires(stored_rows(spark, tables_dir))


def multi_exposure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that spread to other exposures."""
    return ops.multi_exposure_incidents(stored_rows(spark, tables_dir))


def station_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per station area and month, ranked within the month."""
    return ops.station_workload(stored_rows(spark, tables_dir))


def first_unit_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each unit arrives first and how quickly."""
    return ops.first_unit_response(stored_rows(spark, tables_dir))


def detector_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector presence, operation and effectiveness against civilian casualties."""
    return ops.detector_outcomes(stored_rows(spark, tables_dir))


def sprinkler_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extinguishing-system performance with sprinkler heads operating."""
    return ops.sprinkler_performance(stored_rows(spark, tables_dir))


def fire_spread_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floors damaged by extent of fire spread."""
    return ops.fire_spread_damage(stored_rows(spark, tables_dir))


def ignition_cause_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each ignition cause per year."""
    return ops.ignition_cause_by_year(stored_rows(spark, tables_dir))


def property_use_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten property uses with the most fires."""
    return ops.property_use_top(stored_rows(spark, tables_dir))


def mutual_aid_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of incidents per year with mutual aid."""
    return ops.mutual_aid_share(stored_rows(spark, tables_dir))


def nearest_station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each located incident to its own and to the nearest station."""
    return ops.nearest_station_distance(stored_rows(spark, tables_dir), fire_stations(spark, tables_dir))


def fire_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of fires close in place and time, for arson investigation."""
    return places.fire_series(stored_rows(spark, tables_dir))


def locate_unmapped_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A location for each row without a usable point: its address's, else its station's."""
    return places.locate_unmapped(stored_rows(spark, tables_dir), fire_stations(spark, tables_dir))


def station_overcommitment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: most incidents open at once, and minutes with more than its engines."""
    return staffing.station_overcommitment(stored_rows(spark, tables_dir), fire_stations(spark, tables_dir))


def response_under_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response times by how many incidents the battalion already has open."""
    return staffing.response_under_load(stored_rows(spark, tables_dir))


def duration_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each kind of incident ties up crews, counting those still open."""
    return durations.duration_survival(source_rows(spark, tables_dir))


def response_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each battalion's response times shifted lastingly."""
    return durations.response_change_points(stored_rows(spark, tables_dir))


def station_siting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where five more stations would bring the most incidents within a kilometre of one."""
    return siting.station_siting(stored_rows(spark, tables_dir), fire_stations(spark, tables_dir))


def grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per 0.01-degree grid cell."""
    return ops.grid_density(stored_rows(spark, tables_dir))


def zipcode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct incidents per five-digit zip code."""
    return ops.zipcode_summary(stored_rows(spark, tables_dir))


def situation_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mix of incident categories."""
    return ops.situation_category_mix(stored_rows(spark, tables_dir))


def incident_grain_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per incident, written as a table partitioned by the month of its first day.

    The table is written to ``output`` (a fresh folder under the checkpoint root by default)
    and the returned DataFrame reads it back.
    """
    from emberlake.session import fresh_folder

    grain = ops.incident_grain(stored_rows(spark, tables_dir)).withColumn(
        "first_month", F.trunc("first_day", "month"))
    target = output or fresh_folder(spark, "incident-grain")
    write_table(grain, target, partition_by=["first_month"], sort_by=["incident_number"],
                overwrite="static")
    return spark.read.schema(grain.schema).parquet(target).drop("first_month")


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot spots of incident locations from k-means run to convergence."""
    from emberlake.operators.planning import hotspot_clusters as clusters

    return clusters(stored_rows(spark, tables_dir))


def incident_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily incident forecasts per battalion for the two weeks after the last stored day."""
    from emberlake.operators.planning import incident_volume_forecast as forecast

    return forecast(stored_rows(spark, tables_dir))
