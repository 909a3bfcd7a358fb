"""Taxi trip pipelines: unify the two feeds, clean, enrich, attach zones, and report.

Flow: ``harmonize_feeds`` -> ``clean_trips`` -> ``enrich_trips`` -> ``attach_pickup_zones`` -> reports.
Each step is a ``DataFrame -> DataFrame`` transform; the ``trip_*`` jobs at the bottom read the raw
tables from a folder and run one report each. Jobs that store a table write it under the session's
shared folder (``spark.checkpoint.dir``).

Scale notes: the zone table is a fixed-size dimension and is copied to every executor while Spark
finds it small; every report aggregates map-side before its single shuffle; ranked reports let
Spark cut each hour or borough to its top rows before the shuffle; the running fare total uses the
two-level ordered scan, so a busy day never lands whole in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.dates import duration_minutes, weekday_number
from tessera.functions.labels import TRIP_DISTANCE_EDGES, TRIP_DISTANCE_LABELS, bucketize, code_label
from tessera.functions.numbers import round_half_up, safe_divide
from tessera.operators import aggregates, joins, partitions, scans
from tessera.operators.checks import same_rows
from tessera.operators.caching import kept
from tessera.operators.constraints import foreign_key_violations
from tessera.sources import layout
from tessera.sources.schemas import GREEN_TRIPS, TAXI_ZONES, YELLOW_TRIPS
from tessera.sources.tables import table_path

log = logging.getLogger(__name__)

UNIFIED_COLUMNS = [
    "trip_id",
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "PULocationID",
]

# Hours counted as rush hour: 7-9 AM and 5-7 PM, as starting hours.
RUSH_HOURS = (7, 8, 17, 18)


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def harmonize_feeds(yellow: DataFrame, green: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Give both feeds the same column names, tag each row with its feed, and stack them.

    Only the columns the reports use are carried, and those of ``more`` that both feeds have; rows are
    kept exactly as they come.
    """

    def unify(df: DataFrame, prefix: str, taxi_type: str) -> DataFrame:
        return df.select(
            "trip_id",
            F.lit(taxi_type).alias("taxi_type"),
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "payment_type",
            "PULocationID",
            *more,
        )

    return unify(yellow, "tpep", "yellow").unionByName(unify(green, "lpep", "green"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Plausible trips: positive distance and fare, 1-6 passengers, a pickup time (NULL fails)."""
    return trips.filter(
        (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & F.col("passenger_count").between(1, 6)
        & F.col("pickup_datetime").isNotNull()
    )


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add duration, speed, tip share, pickup hour and weekday and a payment label; keep plausible
    durations (1-120 minutes) and rounded speeds (1-80 mph)."""
    duration = duration_minutes("pickup_datetime", "dropoff_datetime")
    enriched = trips.withColumns(
        {
            "duration_min": duration,
            "speed_mph": round_half_up(safe_divide(F.col("trip_distance"), duration / 60.0), 2),
            "tip_pct": round_half_up(F.col("tip_amount") / F.col("fare_amount") * 100.0, 1),
            "pickup_hour": F.hour("pickup_datetime"),
            "pickup_dow": weekday_number("pickup_datetime"),
            "payment_label": code_label("payment_type"),
        }
    )
    return enriched.filter(F.col("duration_min").between(1, 120) & F.col("speed_mph").between(1, 80))


def attach_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join on the pickup location: ``pickup_zone`` and ``pickup_borough`` (NULL when unknown)."""
    dim = zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Zone").alias("pickup_zone"),
        F.col("Borough").alias("pickup_borough"),
    )
    return joins.join_small_side(trips, dim, "PULocationID", "left")


def zone_lookup_columns(zoned: DataFrame) -> DataFrame:
    """The columns of a trip with its pickup zone and borough."""
    return zoned.select(
        "trip_id",
        "taxi_type",
        "pickup_datetime",
        "PULocationID",
        "trip_distance",
        "fare_amount",
        "tip_pct",
        "speed_mph",
        "duration_min",
        "pickup_hour",
        "pickup_zone",
        "pickup_borough",
    )


def borough_report(zoned: DataFrame) -> DataFrame:
    """Per known pickup borough: trips and average fare, tip share, distance, speed and duration."""
    return (
        zoned.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"),
            round_half_up(F.avg("tip_pct"), 1).alias("avg_tip_pct"),
            round_half_up(F.avg("trip_distance"), 2).alias("avg_distance_mi"),
            round_half_up(F.avg("speed_mph"), 1).alias("avg_speed_mph"),
            round_half_up(F.avg("duration_min"), 1).alias("avg_duration_min"),
        )
        .orderBy(F.col("total_trips").desc())
    )


def demand_heatmap(zoned: DataFrame) -> DataFrame:
    """Trips per (pickup borough, pickup hour), long form, no rows for empty cells."""
    return (
        zoned.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("pickup_borough", "pickup_hour")
    )


def top_fares_by_hour(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Fares ranked ``k`` or better in each pickup hour, with dense rank and the hour's mean fare.

    The hour means come from a separate map-side aggregate (at most 24 rows) taken over all trips,
    so the ranked window only ever holds each hour's top rows.
    """
    w = Window.partitionBy("pickup_hour").orderBy(F.col("fare_amount").desc())
    ranked = (
        enriched.select("pickup_hour", "fare_amount")
        .withColumns({"rank_in_hour": F.rank().over(w), "dense_rank": F.dense_rank().over(w)})
        .filter(F.col("rank_in_hour") <= k)
    )
    means = enriched.groupBy("pickup_hour").agg(F.avg("fare_amount").alias("avg_fare_in_hour"))
    # One row per hour of the day: at most 24 rows, so it is copied without a size pass.
    return (
        ranked.join(F.broadcast(means), "pickup_hour")
        .select("pickup_hour", "fare_amount", "avg_fare_in_hour", "rank_in_hour", "dense_rank")
        .orderBy("pickup_hour", "rank_in_hour")
    )


def daily_running_fare(enriched: DataFrame) -> DataFrame:
    """Running fare total within each pickup day, in (pickup time, trip id) order."""
    rows = enriched.select(
        F.to_date("pickup_datetime").alias("_day"), "pickup_datetime", "trip_id", "fare_amount"
    )
    scanned = scans.running_scan(
        rows,
        keys=["_day"],
        order=["pickup_datetime", "trip_id"],
        measures={"running_total": (scans.SUM, F.col("fare_amount"))},
    )
    return scanned.select("pickup_datetime", "trip_id", "fare_amount", "running_total")


def high_tip_pair_counts(enriched: DataFrame, threshold: float = 20.0) -> DataFrame:
    """For each pickup location: trips tipping over ``threshold`` percent, all trips, and the
    number of (high-tip trip, trip) pairs the location forms.

    The pairs are counted from the two per-location totals instead of being listed, since their
    number grows with the square of a busy location's trips.
    """
    per_location = enriched.groupBy("PULocationID").agg(
        F.count_if(F.col("tip_pct") > threshold).alias("high_tip_trips"),
        F.count(F.lit(1)).alias("trips"),
    )
    return per_location.filter(F.col("high_tip_trips") > 0).withColumn(
        "pairs", F.col("high_tip_trips") * F.col("trips")
    )


def zones_without_high_tips(enriched: DataFrame, zones: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Zones where no trip tipped over ``threshold`` percent, including zones with no trips."""
    tipped = (
        enriched.filter(F.col("tip_pct") > threshold)
        .select(F.col("PULocationID").alias("LocationID"))
        .distinct()
    )
    return zones.join(tipped, "LocationID", "left_anti").select(
        F.col("LocationID").alias("PULocationID"), "Zone"
    )


def top_pickup_zones(zoned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the most trips; ties at the cut go to the smaller name."""
    counts = (
        zoned.filter(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_zone")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return aggregates.top_k(counts, [F.col("trip_count").desc(), F.col("pickup_zone").asc()], k)


def rush_hour_tips(enriched: DataFrame, rush_hours=RUSH_HOURS) -> DataFrame:
    """Average tip share and trip count in rush hours against off-peak hours."""
    category = F.when(F.col("pickup_hour").isin(list(rush_hours)), "rush").otherwise("off-peak")
    return enriched.groupBy(category.alias("time_category")).agg(
        round_half_up(F.avg("tip_pct"), 2).alias("avg_tip_pct"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def top_zones_per_borough(zoned: DataFrame, k: int = 3) -> DataFrame:
    """Per borough, the ``k`` zones with the highest average fare (competition rank)."""
    per_zone = (
        zoned.filter(F.col("pickup_borough").isNotNull() & F.col("pickup_zone").isNotNull())
        .groupBy("pickup_borough", "pickup_zone")
        .agg(F.avg("fare_amount").alias("_avg"))
    )
    ranked = aggregates.top_k_per_group(per_zone, ["pickup_borough"], [F.col("_avg").desc()], k)
    return ranked.select(
        "pickup_borough", "pickup_zone", round_half_up(F.col("_avg"), 2).alias("avg_fare"), "rank"
    )


def distance_class(enriched: DataFrame) -> DataFrame:
    """Label each trip short, medium or long by distance (NULL distance: unknown)."""
    label = bucketize("trip_distance", TRIP_DISTANCE_EDGES, TRIP_DISTANCE_LABELS, "left", "unknown")
    return enriched.select("trip_id", "trip_distance", label.alias("trip_class"))


def zone_flows(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup and dropoff location: zone names, trips, mean fare and duration, share of the pickup's trips."""
    pairs = enriched.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("duration_min").alias("avg_duration_min"),
    )
    # The pairs are an aggregate already: a pickup location has one row for each dropoff location.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("PULocationID"))
    pairs = pairs.withColumn("pickup_share", share)
    for side, name in (("PULocationID", "pickup_zone"), ("DOLocationID", "dropoff_zone")):
        pairs = pairs.join(zones.select(F.col("LocationID").alias(side), F.col("Zone").alias(name)), side, "left")
    return pairs.select(
        "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "avg_fare", "avg_duration_min",
        "pickup_share",
    )


def reject_reason(trips: DataFrame) -> DataFrame:
    """Unified trips that ``clean_trips`` or ``enrich_trips`` leaves out, with the first rule they fail."""
    duration = duration_minutes("pickup_datetime", "dropoff_datetime")
    speed = round_half_up(safe_divide(F.col("trip_distance"), duration / 60.0), 2)
    rules = {
        "distance": F.col("trip_distance") > 0,
        "fare": F.col("fare_amount") > 0,
        "passengers": F.col("passenger_count").between(1, 6),
        "pickup_time": F.col("pickup_datetime").isNotNull(),
        "duration": duration.between(1, 120),
        "speed": speed.between(1, 80),
    }
    reasons = [F.when(~F.coalesce(kept_by, F.lit(False)), F.lit(name)) for name, kept_by in rules.items()]
    return trips.withColumn("reason", F.coalesce(*reasons)).filter(F.col("reason").isNotNull())


def join_columns(zoned: DataFrame) -> DataFrame:
    """Trip id, pickup location, fare and the joined zone and borough."""
    return zoned.select("trip_id", "PULocationID", "fare_amount", "pickup_zone", "pickup_borough")


def _zone_dim(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Zone").alias("pickup_zone"),
        F.col("Borough").alias("pickup_borough"),
    )


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both trip feeds, each read with its own declared schema."""
    yellow = spark.read.schema(YELLOW_TRIPS).parquet(table_path(tables_dir, "yellow_trips"))
    green = spark.read.schema(GREEN_TRIPS).parquet(table_path(tables_dir, "green_trips"))
    return yellow, green


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxi zone table under its declared schema."""
    return spark.read.schema(TAXI_ZONES).parquet(table_path(tables_dir, "taxi_zones"))


def unified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked feeds as a lazy plan (filters and column pruning reach both scans)."""
    return harmonize_feeds(*read_feeds(spark, tables_dir))


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned and enriched trips as a lazy plan over both feeds."""
    return enrich_trips(clean_trips(unified_trips(spark, tables_dir)))


def zoned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips with their pickup zone and borough, as a lazy plan."""
    return attach_pickup_zones(enriched_trips(spark, tables_dir), read_zones(spark, tables_dir))


def trip_feed_harmonize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the unified trip table and return the stored copy."""
    out_dir = out_dir or workspace.run_dir(spark, "unified_trips")
    return workspace.write_and_reload(unified_trips(spark, tables_dir), out_dir)


def trip_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible trips of both feeds (distance, fare, passengers and pickup time checked)."""
    return clean_trips(unified_trips(spark, tables_dir))


def trip_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the enriched trip table and return the stored copy."""
    out_dir = out_dir or workspace.run_dir(spark, "enriched_trips")
    return workspace.write_and_reload(enriched_trips(spark, tables_dir), out_dir)


def trip_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched trip with its pickup zone and borough (NULL when unknown)."""
    return zone_lookup_columns(zoned_trips(spark, tables_dir))


def trip_borough_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup borough: trips and average fare, tip share, distance, speed and duration."""
    return borough_report(zoned_trips(spark, tables_dir))


def trip_demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup borough and pickup hour, in long form."""
    return demand_heatmap(zoned_trips(spark, tables_dir))


def trip_top_fares_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest fares of each pickup hour with rank, dense rank and the hour's mean fare."""
    return top_fares_by_hour(enriched_trips(spark, tables_dir))


def trip_daily_running_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fare total within each pickup day, in pickup order."""
    return daily_running_fare(enriched_trips(spark, tables_dir))


def trip_high_tip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup location: high-tip trips, all trips and the pairs they form."""
    return high_tip_pair_counts(enriched_trips(spark, tables_dir))


def trip_zones_without_high_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones where no enriched trip tipped over 20%, including zones without trips."""
    return zones_without_high_tips(enriched_trips(spark, tables_dir), read_zones(spark, tables_dir))


def trip_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones by enriched trips, named by zone."""
    return top_pickup_zones(zoned_trips(spark, tables_dir))


def trip_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where trips go: trips, mean fare and duration and share of the pickup's trips for each dropoff."""
    trips = harmonize_feeds(*read_feeds(spark, tables_dir), more=("DOLocationID",))
    return zone_flows(enrich_trips(clean_trips(trips)), read_zones(spark, tables_dir))


def trip_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the trips that the enriched table leaves out, with the rule they fail; count them by feed and rule."""
    trips = unified_trips(spark, tables_dir)
    rejected = workspace.write_and_reload(reject_reason(trips), out_dir or workspace.run_dir(spark, "trip_rejects"))
    feeds = trips.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("_all"))
    counts = rejected.groupBy("taxi_type", "reason").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(feeds, "taxi_type").select(
        "taxi_type", "reason", "trips", (F.col("trips") / F.col("_all")).alias("feed_share")
    )


def trip_rush_hour_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average tip share and trip count in rush hours against off-peak hours."""
    return rush_hour_tips(enriched_trips(spark, tables_dir))


def trip_top_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three pickup zones with the highest average fare in each borough."""
    return top_zones_per_borough(zoned_trips(spark, tables_dir))


def trip_distance_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched trip labelled short, medium or long by distance."""
    return distance_class(enriched_trips(spark, tables_dir))


def trip_location_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup locations and their share of all enriched trips."""
    return aggregates.key_share_profile(enriched_trips(spark, tables_dir), "PULocationID", 10)


def trip_zone_fk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup locations used by either feed that have no zone row, with their trip counts."""
    used = unified_trips(spark, tables_dir).select("PULocationID")
    return foreign_key_violations(used, read_zones(spark, tables_dir), "PULocationID", "LocationID", "trip_count")


def trip_join_strategy_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone join run with the zones copied to every executor and with both sides shuffled and
    sorted; raises if the two differ, returns the copied-zones result."""
    trips = enriched_trips(spark, tables_dir).select("trip_id", "PULocationID", "fare_amount")
    trips = workspace.write_and_reload(trips, workspace.run_dir(spark, "join_parity"))  # read three times
    dim = _zone_dim(read_zones(spark, tables_dir))
    copied = joins.join_small_side(trips, dim, "PULocationID", "left")
    shuffled = joins.join_sort_merge(trips, dim, "PULocationID", "left")
    equal = same_rows(copied, shuffled)
    log.info("zone join with copied zones equals the shuffled join: %s", equal)
    if not equal:
        raise AssertionError("broadcast and sort-merge zone joins returned different rows")
    return join_columns(copied)


def trip_salted_zone_join(spark: SparkSession, tables_dir: str, n: int = 5, k: int = 10) -> DataFrame:
    """Zone join with every heavy pickup location spread over ``n`` salt values.

    Stores beside the run the ``k`` busiest locations (``heaviest_locations``) and the rows of each
    partition before and after salting (``partition_sizes``: layout, partition_id, rows); returns the
    joined rows, equal to the plain join.
    """
    out_dir = workspace.run_dir(spark, "salted_zone_join")
    log.info("reports of the salted zone join: %s", out_dir)
    trips = enriched_trips(spark, tables_dir).select("trip_id", "PULocationID", "fare_amount")
    trips = workspace.write_and_reload(trips, f"{out_dir}/trips")
    aggregates.key_share_profile(trips, "PULocationID", k).write.parquet(f"{out_dir}/heaviest_locations")
    heavy = joins.heavy_keys(trips, "PULocationID")
    salted_partition_sizes(trips, heavy, n).write.parquet(f"{out_dir}/partition_sizes")
    dim = _zone_dim(read_zones(spark, tables_dir))
    return join_columns(joins.join_salted(trips, dim, "PULocationID", n, "left", hot_keys=heavy))


def salted_partition_sizes(trips: DataFrame, heavy: DataFrame, n: int) -> DataFrame:
    """Rows of each partition when trips are dealt by location, and by location and salt."""
    parts = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = trips.join(heavy.withColumn("_hot", F.lit(True)), "PULocationID", "left")
    salted = marked.withColumn("_salt", joins.salt_column(trips, n, F.coalesce("_hot", F.lit(False))))
    layouts = {
        "by_location": partitions.repartition_by_key(trips, parts, "PULocationID"),
        "by_location_and_salt": partitions.repartition_by_key(salted, parts, "PULocationID", "_salt"),
    }
    before, after = (partitions.partition_sizes(df).withColumn("layout", F.lit(k)) for k, df in layouts.items())
    return before.unionByName(after).select("layout", "partition_id", "rows")


def trip_partition_profile(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Rows per partition after even, pickup-location and payment-type repartitioning, and after
    merging the even layout into half as many partitions without a shuffle."""
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    trips = enriched_trips(spark, tables_dir).select("trip_id", "PULocationID", "payment_type")
    trips = workspace.write_and_reload(trips, workspace.run_dir(spark, "partition_profile"))  # read once for each layout
    even = partitions.repartition_even(trips, n)
    layouts = {
        "even": even,
        "even_coalesced": partitions.coalesce_partitions(even, max(1, n // 2)),
        "by_location": partitions.repartition_by_key(trips, n, "PULocationID"),
        "by_payment_type": partitions.repartition_by_key(trips, n, "payment_type"),
    }
    parts = [partitions.partition_sizes(df).withColumn("layout", F.lit(name)) for name, df in layouts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layout", "partition_id", "rows")


def trip_cached_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and mean fare, tip share and speed, all from one kept copy of the enriched trips."""
    enriched = enriched_trips(spark, tables_dir).select("fare_amount", "tip_pct", "speed_mph")
    with kept(enriched) as trips:
        trip_count = trips.count()
        means = trips.agg(
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("tip_pct").alias("avg_tip_pct"),
            F.avg("speed_mph").alias("avg_speed_mph"),
        ).first()
    return spark.createDataFrame(
        [(trip_count, means["avg_fare"], means["avg_tip_pct"], means["avg_speed_mph"])],
        "trip_count bigint, avg_fare double, avg_tip_pct double, avg_speed_mph double",
    )


def trip_hourly_export(spark: SparkSession, tables_dir: str, hour: int = 8) -> DataFrame:
    """Store enriched trips by pickup hour, read back one hour, and count rows and files per hour.

    Raises if the hour read back differs from that hour's enriched trips.
    """
    out_dir = workspace.run_dir(spark, "trips_by_hour")
    enriched = trip_enrich(spark, tables_dir, f"{out_dir}/enriched")
    layout.write_partitioned(enriched, f"{out_dir}/by_hour", ["pickup_hour"])
    stored_schema = enriched.schema
    back = layout.read_partition(spark, f"{out_dir}/by_hour", "pickup_hour", hour, stored_schema)
    if not same_rows(back.select(*enriched.columns), enriched.filter(F.col("pickup_hour") == hour)):
        raise AssertionError(f"hour {hour} read back differs from the enriched trips")
    files = layout.file_layout(spark, f"{out_dir}/by_hour", "pickup_hour", stored_schema)
    return (
        files.groupBy(F.col("pickup_hour").cast("int").alias("pickup_hour"))
        .agg(F.sum("rows").alias("trip_count"), F.count(F.lit(1)).alias("file_count"))
        .orderBy("pickup_hour")
    )


def trip_borough_export(spark: SparkSession, tables_dir: str, borough: str | None = None) -> DataFrame:
    """Store zone-matched enriched trips by borough and read one borough back (default: busiest)."""
    out_dir = workspace.run_dir(spark, "trips_by_borough")
    zoned = zoned_trips(spark, tables_dir).filter(F.col("pickup_borough").isNotNull())
    rows = workspace.write_and_reload(
        zoned.select("trip_id", "PULocationID", "fare_amount", "tip_pct", "pickup_borough"), f"{out_dir}/matched"
    )
    if borough is None:
        busiest = rows.groupBy("pickup_borough").count().orderBy(F.col("count").desc(), "pickup_borough").first()
        borough = None if busiest is None else busiest["pickup_borough"]
    layout.write_by_text(rows, f"{out_dir}/by_borough", "pickup_borough")
    return layout.read_by_text(spark, f"{out_dir}/by_borough", "pickup_borough", borough, rows.schema)


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

ENRICHED_SQL = """
WITH trips AS (
    SELECT trip_id, 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, fare_amount,
           tip_amount, payment_type, PULocationID
    FROM yellow_trips
    UNION ALL
    SELECT trip_id, 'green', lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count,
           trip_distance, fare_amount, tip_amount, payment_type, PULocationID
    FROM green_trips
),
clean AS (
    SELECT * FROM trips
    WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
      AND pickup_datetime IS NOT NULL
),
timed AS (
    SELECT *, CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 60.0 AS duration_min
    FROM clean
),
enriched AS (
    SELECT *,
        CAST(round(TRY_CAST(trip_distance / (NULLIF(duration_min, 0) / 60.0) AS DECIMAL(28,10)), 2) AS DOUBLE) AS speed_mph,
        CAST(round(TRY_CAST(tip_amount / fare_amount * 100.0 AS DECIMAL(28,10)), 1) AS DOUBLE) AS tip_pct,
        CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
        CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' ELSE 'Other' END AS payment_label
    FROM timed
),
kept AS (
    SELECT * FROM enriched
    WHERE duration_min BETWEEN 1 AND 120 AND speed_mph BETWEEN 1 AND 80
),
zoned AS (
    SELECT k.*, z.Zone AS pickup_zone, z.Borough AS pickup_borough
    FROM kept k LEFT JOIN taxi_zones z ON k.PULocationID = z.LocationID
)
"""


def _round(expr: str, places: int) -> str:
    return f"CAST(round(TRY_CAST({expr} AS DECIMAL(28,10)), {places}) AS DOUBLE)"


TRIPS_UNIFIED_SQL = ENRICHED_SQL + "SELECT * FROM trips"

TRIPS_CLEAN_SQL = ENRICHED_SQL + "SELECT * FROM clean"

TRIPS_ENRICHED_SQL = (
    ENRICHED_SQL
    + """SELECT trip_id, taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       fare_amount, tip_amount, payment_type, PULocationID, duration_min, speed_mph, tip_pct,
       pickup_hour, pickup_dow, payment_label FROM kept"""
)

TRIPS_ZONED_SQL = (
    ENRICHED_SQL
    + """SELECT trip_id, taxi_type, pickup_datetime, PULocationID, trip_distance, fare_amount, tip_pct,
       speed_mph, duration_min, pickup_hour, pickup_zone, pickup_borough FROM zoned"""
)

BOROUGH_REPORT_SQL = (
    ENRICHED_SQL
    + f"""SELECT pickup_borough, count(*) AS total_trips,
       {_round('avg(fare_amount)', 2)} AS avg_fare,
       {_round('avg(tip_pct)', 1)} AS avg_tip_pct,
       {_round('avg(trip_distance)', 2)} AS avg_distance_mi,
       {_round('avg(speed_mph)', 1)} AS avg_speed_mph,
       {_round('avg(duration_min)', 1)} AS avg_duration_min
FROM zoned WHERE pickup_borough IS NOT NULL
GROUP BY pickup_borough ORDER BY total_trips DESC"""
)

DEMAND_HEATMAP_SQL = (
    ENRICHED_SQL
    + """SELECT pickup_borough, pickup_hour, count(*) AS count
FROM zoned WHERE pickup_borough IS NOT NULL
GROUP BY pickup_borough, pickup_hour ORDER BY pickup_borough, pickup_hour"""
)

TOP_FARES_BY_HOUR_SQL = (
    ENRICHED_SQL
    + """, ranked AS (
    SELECT pickup_hour, fare_amount,
        avg(fare_amount) OVER (PARTITION BY pickup_hour) AS avg_fare_in_hour,
        CAST(rank() OVER (PARTITION BY pickup_hour ORDER BY fare_amount DESC) AS INTEGER) AS rank_in_hour,
        CAST(dense_rank() OVER (PARTITION BY pickup_hour ORDER BY fare_amount DESC) AS INTEGER) AS dense_rank
    FROM kept
)
SELECT * FROM ranked WHERE rank_in_hour <= 3 ORDER BY pickup_hour, rank_in_hour"""
)

DAILY_RUNNING_FARE_SQL = (
    ENRICHED_SQL
    + """SELECT pickup_datetime, trip_id, fare_amount,
    sum(fare_amount) OVER (PARTITION BY CAST(pickup_datetime AS DATE)
                           ORDER BY pickup_datetime, trip_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM kept"""
)

HIGH_TIP_PAIR_COUNTS_SQL = (
    ENRICHED_SQL
    + """SELECT PULocationID, count(*) FILTER (WHERE tip_pct > 20) AS high_tip_trips, count(*) AS trips,
       count(*) FILTER (WHERE tip_pct > 20) * count(*) AS pairs
FROM kept GROUP BY PULocationID HAVING count(*) FILTER (WHERE tip_pct > 20) > 0"""
)

ZONES_WITHOUT_HIGH_TIPS_SQL = (
    ENRICHED_SQL
    + """SELECT LocationID AS PULocationID, Zone FROM taxi_zones
WHERE LocationID NOT IN (SELECT PULocationID FROM kept WHERE tip_pct > 20 AND PULocationID IS NOT NULL)"""
)

TOP_PICKUP_ZONES_SQL = (
    ENRICHED_SQL
    + """SELECT pickup_zone, count(*) AS trip_count FROM zoned WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone ORDER BY trip_count DESC, pickup_zone ASC LIMIT 10"""
)

RUSH_HOUR_TIPS_SQL = (
    ENRICHED_SQL
    + f"""SELECT CASE WHEN pickup_hour IN (7, 8, 17, 18) THEN 'rush' ELSE 'off-peak' END AS time_category,
       {_round('avg(tip_pct)', 2)} AS avg_tip_pct, count(*) AS trip_count
FROM kept GROUP BY 1"""
)

TOP_ZONES_PER_BOROUGH_SQL = (
    ENRICHED_SQL
    + f""", per_zone AS (
    SELECT pickup_borough, pickup_zone, avg(fare_amount) AS a FROM zoned
    WHERE pickup_borough IS NOT NULL AND pickup_zone IS NOT NULL
    GROUP BY pickup_borough, pickup_zone
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY a DESC) AS INTEGER) AS rank FROM per_zone
)
SELECT pickup_borough, pickup_zone, {_round('a', 2)} AS avg_fare, rank FROM ranked WHERE rank <= 3"""
)

DISTANCE_CLASS_SQL = (
    ENRICHED_SQL
    + """SELECT trip_id, trip_distance,
    CASE WHEN trip_distance IS NULL THEN 'unknown' WHEN trip_distance < 1 THEN 'short'
         WHEN trip_distance < 5 THEN 'medium' ELSE 'long' END AS trip_class
FROM kept"""
)

LOCATION_SKEW_PROFILE_SQL = (
    ENRICHED_SQL
    + f"""SELECT PULocationID, count(*) AS count,
       {_round('100.0 * count(*) / (SELECT count(*) FROM kept)', 2)} AS pct
FROM kept GROUP BY PULocationID ORDER BY count DESC, PULocationID ASC LIMIT 10"""
)

ZONE_FK_CHECK_SQL = """
SELECT PULocationID, count(*) AS trip_count FROM (
    SELECT PULocationID FROM yellow_trips UNION ALL SELECT PULocationID FROM green_trips
) t
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY PULocationID
"""

ZONE_JOIN_SQL = (
    ENRICHED_SQL + "SELECT trip_id, PULocationID, fare_amount, pickup_zone, pickup_borough FROM zoned"
)

CACHED_AVERAGES_SQL = (
    ENRICHED_SQL
    + """SELECT count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(tip_pct) AS avg_tip_pct,
       avg(speed_mph) AS avg_speed_mph FROM kept"""
)

HOURLY_EXPORT_COUNTS_SQL = (
    ENRICHED_SQL + "SELECT pickup_hour, count(*) AS trip_count FROM kept GROUP BY pickup_hour ORDER BY pickup_hour"
)

BOROUGH_EXPORT_SQL = (
    ENRICHED_SQL
    + """, matched AS (SELECT * FROM zoned WHERE pickup_borough IS NOT NULL),
busiest AS (SELECT pickup_borough FROM matched GROUP BY pickup_borough ORDER BY count(*) DESC, pickup_borough LIMIT 1)
SELECT trip_id, PULocationID, fare_amount, tip_pct, pickup_borough FROM matched
WHERE pickup_borough = (SELECT pickup_borough FROM busiest)"""
)

ZONE_FLOWS_SQL = f"""
WITH enriched AS ({TRIPS_ENRICHED_SQL.strip().rstrip(";")}),
dropoffs AS (
    SELECT DISTINCT trip_id, 'yellow' AS taxi_type, DOLocationID FROM yellow_trips
    UNION ALL SELECT DISTINCT trip_id, 'green', DOLocationID FROM green_trips
),
pairs AS (
    SELECT PULocationID, DOLocationID, count(*) AS trips, avg(fare_amount) AS avg_fare,
           avg(duration_min) AS avg_duration_min
    FROM enriched JOIN dropoffs USING (trip_id, taxi_type) GROUP BY ALL
)
SELECT PULocationID, DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, trips, avg_fare, avg_duration_min,
       trips / sum(trips) OVER (PARTITION BY PULocationID) AS pickup_share
FROM pairs LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
"""
