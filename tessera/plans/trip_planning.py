"""Trip reports for planning: expected demand, taxis under way, central locations, usual fares, expected
durations, and trips stored by location or month.

All of them start from the enriched trips of ``tessera.plans.trips``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import workspace
from tessera.functions.dates import month_text
from tessera.operators.forecasts import forecast_hourly_counts
from tessera.operators.intervals import under_way_by_minute
from tessera.operators.networks import centrality
from tessera.plans import trips
from tessera.sources import layout


def trip_demand_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 12, 1), days: int = 28) -> DataFrame:
    """Expected trips per pickup borough and hour for ``days`` days from ``start``, from earlier trips only."""
    known = trips.zoned_trips(spark, tables_dir).where(F.col("pickup_borough").isNotNull() & (F.col("pickup_datetime") < F.lit(start)))
    counts = known.select("pickup_borough", F.to_date("pickup_datetime").alias("day"), F.col("pickup_hour").alias("hour"), F.lit(1).alias("count"))
    forecast = forecast_hourly_counts(counts, "pickup_borough", start, days)
    return forecast.select("pickup_borough", F.col("day").alias("pickup_date"), F.col("hour").alias("pickup_hour"), F.col("expected").alias("predicted_trips"))


def trip_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at each minute, per pickup borough (NULL: locations without a zone)."""
    counted = under_way_by_minute(trips.zoned_trips(spark, tables_dir), ["pickup_borough"], "pickup_datetime", "dropoff_datetime")
    return counted.withColumnRenamed("count", "trips")


def named_locations(rows: DataFrame, zones: DataFrame, location: str, name: str) -> DataFrame:
    """``rows`` with the zone name of a location column (NULL for locations without a zone)."""
    return rows.join(zones.select(F.col("LocationID").alias(location), F.col("Zone").alias(name)), location, "left")


def trip_zone_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each location is in the trip network: the share of time a taxi that keeps taking trips spends there."""
    flows = trips.trip_zone_flows(spark, tables_dir)
    links = flows.select(F.col("PULocationID").alias("source"), F.col("DOLocationID").alias("target"), F.col("pickup_share").alias("share"))
    ranked = centrality(links).withColumnRenamed("node", "LocationID")
    return named_locations(ranked, trips.read_zones(spark, tables_dir), "LocationID", "zone").select("LocationID", "zone", "centrality")


def fare_quantiles(enriched: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per pickup location: trips, median and 95th-percentile fare, each a fare that was paid.

    Every task summarises its own trips, and the summaries are merged: a quantile may be off by one part in
    ``accuracy`` of the location's trips, and no location's fares are ever sorted in one place.
    """
    both = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    found = enriched.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), both.alias("fares"))
    return found.select("PULocationID", "trips", F.col("fares")[0].alias("median_fare"), F.col("fares")[1].alias("p95_fare"))


def trip_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a trip from each pickup location usually costs: median and 95th-percentile fare."""
    fares = named_locations(fare_quantiles(trips.enriched_trips(spark, tables_dir)), trips.read_zones(spark, tables_dir), "PULocationID", "pickup_zone")
    return fares.select("PULocationID", "pickup_zone", "trips", "median_fare", "p95_fare")


def trip_location_files(spark: SparkSession, tables_dir: str, n: int = 20, out_dir: str | None = None) -> DataFrame:
    """Store enriched trips in at most ``n`` files, each pickup location whole in one of them; report each location's file and its size."""
    out_dir = out_dir or workspace.run_dir(spark, "trips_by_location")
    enriched = trips.enriched_trips(spark, tables_dir)
    layout.write_keys_together(enriched, out_dir, "PULocationID", n)
    stored = spark.read.schema(enriched.schema).parquet(out_dir)
    counts = stored.groupBy("PULocationID", F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("trips"))
    file_rows = F.sum("trips").over(Window.partitionBy("file_path"))
    return counts.select("PULocationID", "trips", "file_path", file_rows.alias("file_rows"))


def estimate_durations(past: DataFrame, planned: DataFrame, usual_mph: float = 12.0) -> DataFrame:
    """``planned`` with estimated_min, the minutes that a trip of its trip_distance is expected to take.

    Longer trips are faster, so duration is taken as a power of the distance, fitted over all of ``past``
    (trip_distance, duration_min) in two aggregates. A factor then makes the estimates right on average, which
    a fit of logarithms is not. Estimates lie between 1 and 120 minutes, as the durations of valid trips do.
    Without two different distances to learn from, trips go at ``usual_mph``.
    """
    x, y = F.ln("trip_distance"), F.ln("duration_min")
    slope, start = past.agg(F.regr_slope(y, x), F.regr_intercept(y, x)).first()
    if slope is None or start is None:
        slope, start, factor = 1.0, math.log(60 / usual_mph), 1.0
    else:
        factor = past.agg(F.sum("duration_min") / F.sum(F.exp(start + slope * x))).first()[0]
    minutes = F.round(factor * F.exp(start + slope * x), 2)
    return planned.withColumn("estimated_min", F.least(F.greatest(minutes, F.lit(1.0)), F.lit(120.0)))


def trip_duration_estimate(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Expected minutes of each trip picked up from ``start`` on, learned from earlier trips only."""
    known = trips.enriched_trips(spark, tables_dir)
    earlier = F.col("pickup_datetime") < F.lit(start)
    planned = known.where(~earlier).groupBy("taxi_type", "trip_id").agg(F.min("trip_distance").alias("trip_distance"))
    return estimate_durations(known.where(earlier), planned).select("taxi_type", "trip_id", "estimated_min")


def repair_month(spark: SparkSession, path: str, month: str, schema: StructType) -> None:
    """Remove the repeated rows of one pickup_month from the trips stored at ``path``; other months keep their files."""
    repaired = layout.read_partition(spark, path, "pickup_month", month, schema).distinct()
    layout.replace_partitions(workspace.write_and_reload(repaired, workspace.run_dir(spark, "repaired_month")), path, ["pickup_month"])


def trip_month_repair(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    """Store the enriched trips by pickup month, then remove the repeated trips of one month; return the stored table."""
    path = workspace.run_dir(spark, "trips_by_month")
    by_month = trips.enriched_trips(spark, tables_dir).withColumn("pickup_month", month_text("pickup_datetime"))
    layout.write_partitioned(by_month, path, ["pickup_month"])
    repair_month(spark, path, month, by_month.schema)
    return spark.read.schema(by_month.schema).parquet(path)


UNDER_WAY_SQL = (
    trips.ENRICHED_SQL
    + """
SELECT pickup_borough, minute, count(*) AS trips
FROM (
  SELECT pickup_borough, unnest(generate_series(
    date_trunc('minute', pickup_datetime), dropoff_datetime, INTERVAL 1 MINUTE)) AS minute, pickup_datetime, dropoff_datetime
  FROM zoned
)
WHERE minute >= pickup_datetime AND minute < dropoff_datetime
GROUP BY pickup_borough, minute
"""
)
