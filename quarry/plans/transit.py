"""Public-transport delays from a GTFS timetable and realtime feed snapshots.

Feed input is one row per entity of one snapshot file (``feed_entities``).
Snapshot files are named ``<kind>_yyyyMMddHHmmss.pb``; the name's time (UTC)
is the snapshot time. A file may have landed twice, in which case all its
rows repeat exactly; every job counts such rows once. Because rows equal in
(file_name, entity_id) are copies, deduplication keys on that pair and runs
*after* pruning to the columns a job needs, so the shuffle carries only those.

The delay job joins the feed to the timetable on the route, not the trip, so
every observation weighs as much as its route has scheduled trips. Instead of
materialising that many-to-many join, each side is reduced per route first:
the timetable to a weight ``w`` per route, the feed to a delay sum ``s`` and
count ``c`` per route; the mean per short name is ``sum(w*s) / sum(w*c)``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_table
from quarry.functions import (
    normalize_route_id,
    snapshot_kind,
    snapshot_time,
    utc_hour_of_day,
    utc_hour_start,
    vehicle_type,
)
from quarry.operators import top_k_per_group
from quarry.operators.components import connected_components
from quarry.sources.feed import decode_snapshots, decoded_entities, list_snapshots, newest_snapshot_path
from quarry.session import scratch_path
from quarry.sources.history import append_history

# File-name kind of trip-update snapshots, and the agency id of the city operator.
TRIP_UPDATES = "trip_updates"
CITY_AGENCY = "2"


def trip_update_rows(feed: DataFrame) -> DataFrame:
    """Rows of trip-updates snapshot files only (vehicle positions are ignored)."""
    return feed.where(F.col("file_name").startswith(TRIP_UPDATES + "_"))


def _arrival_delays() -> Column:
    """Per stop update: NULL without arrival, else the arrival delay with unset read as 0.

    Extracting ``stop_time_update.arrival`` before the lambda lets the Parquet
    scan read only the arrival fields of the nested array.
    """
    return F.transform(
        F.col("stop_time_update.arrival"),
        lambda arrival: F.when(arrival.isNotNull(), F.coalesce(arrival["delay"], F.lit(0))),
    )


def trip_update_entities(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct entity of the trip-updates files, pruned to what the jobs read.

    Jobs that copies of a row don't affect can save the shuffle with ``distinct=False``.

    Columns: file_name, snapshot_time, entity_id, trip_id, raw_route_id,
    route_id (normalised), schedule_relationship, delays (arrival delay per
    stop update, NULL when there is none; NULL array when the entity has no
    stop updates).
    """
    pruned = trip_update_rows(feed).select(
        "file_name",
        "entity_id",
        F.col("trip.trip_id").alias("trip_id"),
        F.col("trip.route_id").alias("raw_route_id"),
        F.col("trip.schedule_relationship").alias("schedule_relationship"),
        _arrival_delays().alias("delays"),
    )
    # Copies of a row are identical, so the distinct pruned rows are the
    # distinct entities; grouping on all pruned columns keeps the
    # deduplication a hash aggregate even though one column is an array.
    return (pruned.distinct() if distinct else pruned).select(
        "file_name",
        snapshot_time("file_name").alias("snapshot_time"),
        "entity_id",
        "trip_id",
        "raw_route_id",
        normalize_route_id("raw_route_id").alias("route_id"),
        "schedule_relationship",
        "delays",
    )


def observations_from_entities(entities: DataFrame) -> DataFrame:
    """One delay observation per stop update of the given entities."""
    return entities.select(
        "file_name",
        "snapshot_time",
        "entity_id",
        "route_id",
        "raw_route_id",
        "trip_id",
        "schedule_relationship",
        F.posexplode("delays").alias("stop_index", "delay"),
    )


def flatten_trip_updates(feed: DataFrame) -> DataFrame:
    """All trip-update snapshots as one delay observation per stop time update."""
    obs = observations_from_entities(trip_update_entities(feed))
    return obs.select(
        "file_name",
        "snapshot_time",
        "entity_id",
        F.col("stop_index").cast("int"),
        "route_id",
        "trip_id",
        "schedule_relationship",
        F.col("delay").cast("int"),
    )


def newest_trip_update_file(feed: DataFrame) -> DataFrame:
    """One row: the trip-updates file whose name carries the greatest time.

    The landing time is deliberately not used: a late file is not newer.
    Only distinct file names are aggregated, map-side, so this is cheap.
    """
    files = trip_update_rows(feed).select("file_name").distinct().withColumn("snapshot_time", snapshot_time("file_name"))
    newest = files.where(F.col("snapshot_time").isNotNull()).agg(
        F.max_by("file_name", F.struct("snapshot_time", "file_name")).alias("file_name")
    )
    return newest.where(F.col("file_name").isNotNull())


def newest_snapshot(feed: DataFrame) -> DataFrame:
    """The feed rows of the newest trip-updates snapshot.

    Its name is looked up first, so that as a literal it reaches the scan, which
    then reads no other snapshot's rows.
    """
    newest = newest_trip_update_file(feed).first()
    return feed.where(F.col("file_name") == newest.file_name if newest else F.lit(False))


def route_weights(routes: DataFrame, trips: DataFrame, agency: DataFrame, agency_id: str = CITY_AGENCY) -> DataFrame:
    """Per timetable route of one operator: its short name and weight ``w``.

    ``w`` is the number of rows the timetable join routes ⋈ trips ⋈ agency
    gives for the route. Trips are counted per route before the join, so
    the large trips table is reduced map-side and never joined row by row.
    """
    trip_counts = trips.groupBy("route_id").agg(F.count(F.lit(1)).alias("n_trips"))
    agency_counts = (
        agency.where(F.col("agency_id") == agency_id).groupBy("agency_id").agg(F.count(F.lit(1)).alias("n_agency"))
    )
    chosen = routes.where(F.col("agency_id") == agency_id).select("route_id", "agency_id", "route_short_name")
    return (
        chosen.join(agency_counts, "agency_id")
        .join(trip_counts, "route_id")
        .select("route_id", "route_short_name", (F.col("n_trips") * F.col("n_agency")).alias("w"))
    )


def route_delay_sums(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` + route: delay sum ``s``, non-NULL count ``c`` and observations ``n``."""
    return observations.groupBy(*keys, "route_id").agg(
        F.sum(F.col("delay").cast("long")).alias("s"),
        F.count("delay").alias("c"),
        F.count(F.lit(1)).alias("n"),
    )


def weighted_route_delays(weights: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Mean delay per ``keys`` + short name, each route weighted by its trip count."""
    joined = sums.join(weights.where(F.col("w") > 0), "route_id")
    agg = joined.groupBy(*keys, "route_short_name").agg(
        F.sum(F.col("w") * F.coalesce("s", F.lit(0))).alias("ws"), F.sum(F.col("w") * F.col("c")).alias("wc")
    )
    return agg.select(
        *keys,
        "route_short_name",
        F.when(F.col("wc") != 0, F.col("ws") / F.col("wc")).cast("double").alias("avg_delay"),
        vehicle_type("route_short_name").alias("vehicle_type"),
    )


def _run_time(at: dt.datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def route_delay_snapshot(
    routes: DataFrame,
    trips: DataFrame,
    agency: DataFrame,
    feed: DataFrame,
    agency_id: str = CITY_AGENCY,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Mean arrival delay per route short name from the newest trip-updates snapshot.

    Worst route first. ``timestamp`` is the run time, the same for all rows;
    pass ``run_time`` to fix it (tests, replays).
    """
    obs = observations_from_entities(trip_update_entities(newest_snapshot(feed)))
    result = weighted_route_delays(route_weights(routes, trips, agency, agency_id), route_delay_sums(obs, []), [])
    return result.select(
        "route_short_name", "avg_delay", "vehicle_type", _run_time(run_time).alias("timestamp")
    ).orderBy(F.col("avg_delay").desc_nulls_last(), "route_short_name")


def route_delay_history(
    routes: DataFrame, trips: DataFrame, agency: DataFrame, feed: DataFrame, agency_id: str = CITY_AGENCY
) -> DataFrame:
    """Route delays of *every* trip-updates snapshot, stamped with the snapshot time.

    Equals :func:`route_delay_snapshot` computed over each snapshot alone,
    but in one pass: the per-route sums are simply keyed by snapshot too.
    """
    return delays_per_snapshot(route_weights(routes, trips, agency, agency_id), feed)


def delays_per_snapshot(weights: DataFrame, feed: DataFrame) -> DataFrame:
    """:func:`route_delay_history` with the timetable already reduced to route weights."""
    obs = observations_from_entities(trip_update_entities(feed))
    return snapshot_delays(weights, route_delay_sums(obs, ["snapshot_time"]))


def snapshot_delays(weights: DataFrame, sums: DataFrame) -> DataFrame:
    """History rows from delay sums per snapshot time and route."""
    result = weighted_route_delays(weights, sums, ["snapshot_time"])
    return result.select("route_short_name", "avg_delay", "vehicle_type", F.col("snapshot_time").alias("timestamp"))


def _feed_trip_ids(entities: DataFrame) -> DataFrame:
    """Trip ids of entities that carry at least one stop update."""
    return entities.where(F.size(F.coalesce("delays", F.array())) > 0).where(F.col("trip_id").isNotNull())


def trip_overlap(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """One row: distinct trip ids found both in the timetable and in the newest snapshot."""
    feed_trips = _feed_trip_ids(trip_update_entities(newest_snapshot(feed))).select("trip_id").distinct()
    common = feed_trips.join(trips.select("trip_id"), "trip_id", "left_semi")
    return common.agg(F.count(F.lit(1)).alias("common_trips"))


def trip_overlap_per_snapshot(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Per trip-updates snapshot: distinct feed trips and how many the timetable knows, zeros included."""
    # Only what is counted is shuffled, not the delays.
    reported = F.when(F.size("stop_time_update.stop_sequence") > 0, F.col("trip.trip_id")).alias("trip_id")
    pairs = trip_update_rows(feed).select("file_name", snapshot_time("file_name").alias("snapshot_time"), reported).distinct()
    known = trips.select("trip_id").distinct().withColumn("known", F.lit(1))
    return (
        pairs.join(known, "trip_id", "left")
        .groupBy("file_name", "snapshot_time")
        .agg(F.count("trip_id").alias("feed_trips"), F.count("known").alias("common_trips"))
    )


def latest_trip_update_snapshot(feed: DataFrame) -> DataFrame:
    """The newest trip-updates snapshot by name time, with landing time and sizes."""
    updates = F.coalesce(F.col("stop_time_update.stop_sequence"), F.array().cast("array<int>"))
    rows = newest_snapshot(feed).select("file_name", "entity_id", "file_modified", F.size(updates).alias("n"))
    distinct = rows.distinct()
    return distinct.groupBy("file_name").agg(
        snapshot_time(F.first("file_name")).alias("snapshot_time"),
        F.max("file_modified").alias("landed"),
        F.count(F.lit(1)).alias("entities"),
        F.sum("n").cast("long").alias("observations"),
    )


def snapshot_catalog(feed: DataFrame) -> DataFrame:
    """Every landed snapshot file: kind, time, landing time and lag, size, landings."""
    per_row = feed.groupBy("file_name", "entity_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("file_modified").alias("landed")
    )
    per_file = per_row.groupBy("file_name").agg(
        F.max("landed").alias("landed"),
        F.count(F.lit(1)).alias("entities"),
        F.max("copies").alias("landings"),
    )
    ts = snapshot_time("file_name")
    return per_file.select(
        "file_name",
        snapshot_kind("file_name").alias("kind"),
        ts.alias("snapshot_time"),
        "landed",
        (F.unix_seconds("landed") - F.unix_seconds(ts)).alias("lag_seconds"),
        "entities",
        "landings",
    )


def unscheduled_feed_trips(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed trips the timetable does not contain, with where and how they were reported."""
    reports = trip_update_rows(feed).select(
        F.col("trip.trip_id").alias("trip_id"), "file_name", snapshot_time("file_name").alias("snapshot_time"),
        F.col("trip.schedule_relationship").alias("schedule_relationship"),
    )
    unknown = reports.where(F.col("trip_id").isNotNull()).distinct().join(trips.select("trip_id"), "trip_id", "left_anti")
    per_file = unknown.groupBy("trip_id", "file_name", "snapshot_time").agg(
        F.collect_set("schedule_relationship").alias("rel")
    )
    return per_file.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("rel")))).alias("relationships"),
    )


def unknown_feed_routes(routes: DataFrame, feed: DataFrame) -> DataFrame:
    """Normalised feed route ids matching no timetable route, with counts and raw ids."""
    obs = observations_from_entities(trip_update_entities(feed)).where(F.col("route_id").isNotNull())
    unknown = obs.join(routes.select("route_id"), "route_id", "left_anti")
    return unknown.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.array_sort(F.collect_set("raw_route_id")).alias("raw_ids"),
        F.count_distinct("file_name").alias("snapshots"),
    )


def distinct_trips_per_route(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL estimate of distinct trips the feed reported per (normalised) route.

    A distinct count is unaffected by repeated rows, so no deduplication
    shuffle is needed; the sketches are merged map-side.
    """
    rows = trip_update_rows(feed).select(
        normalize_route_id("trip.route_id").alias("route_id"), F.col("trip.trip_id").alias("trip_id")
    )
    return rows.groupBy("route_id").agg(
        # The sketch passes over empty strings, so none is given to it.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "trip_id"), lg_config_k)).alias("trips_approx")
    )


def route_delay_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed route: observation count and approximate 50th/90th/99th delay percentiles."""
    obs = flatten_trip_updates(feed).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("route_id").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "route_id", "observations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def hourly_route_delay(observations: DataFrame) -> DataFrame:
    """Observations and mean delay per (hour of snapshot time, route)."""
    return observations.groupBy(utc_hour_start("snapshot_time").alias("window_start"), "route_id").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("delay").alias("avg_delay")
    )


def route_delay_buildup(feed: DataFrame) -> DataFrame:
    """Per route, how late vehicles are at their first and last stop, and what each stop adds.

    A report is one entity with at least two known delays; its first and last are
    found inside the row, so only one small aggregate is shuffled. ``gain_per_stop``
    is the delay gained over all reports by the stops they passed: negative where
    vehicles catch up.
    """
    stops = F.transform("delays", lambda delay, k: F.struct(k.alias("stop"), delay.cast("long").alias("delay")))
    entities = trip_update_entities(feed).where(F.size("delays") > 1).select("route_id", F.filter(stops, lambda s: s["delay"].isNotNull()).alias("known"))
    first, last = F.col("known")[0], F.element_at("known", -1)
    return entities.where(F.size("known") > 1).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(first["delay"]).alias("start_delay"),
        F.avg(last["delay"]).alias("end_delay"),
        (F.sum(last["delay"] - first["delay"]) / F.sum(last["stop"] - first["stop"])).alias("gain_per_stop"),
    )


def stop_observations(feed: DataFrame) -> DataFrame:
    """Arrival delays by stop: one row per stop update with a stop id, distinct rows only."""
    pruned = trip_update_rows(feed).select(
        "file_name",
        "entity_id",
        F.arrays_zip(
            F.col("stop_time_update.stop_id").alias("stop_id"), _arrival_delays().alias("delay")
        ).alias("stops"),
    ).distinct()
    return pruned.select(
        snapshot_time("file_name").alias("snapshot_time"), F.explode("stops").alias("u")
    ).select("snapshot_time", F.col("u.stop_id").alias("stop_id"), F.col("u.delay").alias("delay")).where(
        F.col("stop_id").isNotNull()
    )


def stop_delay_hotspots(feed: DataFrame, k: int = 5, min_observations: int = 3) -> DataFrame:
    """The ``k`` stops with the highest mean arrival delay in each hour of the day (UTC).

    Only stops with at least ``min_observations`` delays in that hour compete;
    ties go to the smaller stop id.
    """
    per_stop = (
        stop_observations(feed)
        .where(F.col("delay").isNotNull())
        .groupBy(utc_hour_of_day("snapshot_time").alias("hour"), "stop_id")
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("delay").alias("avg_delay"))
        .where(F.col("observations") >= min_observations)
    )
    ranked = top_k_per_group(per_stop, ["hour"], [F.col("avg_delay").desc(), F.col("stop_id").asc()], k)
    return ranked.select(F.col("hour").cast("int"), F.col("rank").cast("int"), "stop_id", "observations", "avg_delay")


def stop_network_components(feed: DataFrame) -> DataFrame:
    """Stops grouped into connected networks; stops adjacent in a reported trip are linked."""
    stops = trip_update_rows(feed).select(F.col("stop_time_update.stop_id").alias("ids")).where(F.col("ids").isNotNull())
    n = F.size("ids")
    pairs = stops.select(
        F.explode(
            F.arrays_zip(
                F.slice("ids", 1, F.greatest(n - 1, F.lit(0))).alias("a"),
                F.slice("ids", 2, F.greatest(n - 1, F.lit(0))).alias("b"),
            )
        ).alias("p")
    ).select("p.a", "p.b")
    edges = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = stops.select(F.explode("ids").alias("node")).where(F.col("node").isNotNull())
    return connected_components(edges, nodes).select(F.col("node").alias("stop_id"), "component")


def read_timetable_folder(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """``routes.txt``, ``trips.txt`` and ``agency.txt`` of an extracted timetable, every column a string."""
    def member(name: str) -> DataFrame:
        return spark.read.option("header", True).option("escape", '"').csv(f"{path.rstrip('/')}/{name}.txt")

    return {name: member(name) for name in ("routes", "trips", "agency")}


def append_route_delays(
    routes: DataFrame, trips: DataFrame, agency: DataFrame, feed: DataFrame, history_path: str,
    agency_id: str = CITY_AGENCY, run_time: dt.datetime | None = None,
) -> tuple[DataFrame, int]:
    """Append the newest snapshot's route delays to the history table, created if absent.

    Returns them and the number of trip ids that timetable and snapshot share, which
    is also logged. The run time is fixed once, so every row and every action agree on it.
    """
    at = run_time or dt.datetime.now(dt.timezone.utc)
    result = route_delay_snapshot(routes, trips, agency, feed, agency_id, run_time=at)
    append_history(result, history_path)
    common = trip_overlap(trips, feed).first().common_trips
    logging.getLogger(__name__).info("trip ids shared by timetable and newest snapshot: %d", common)
    return result, common


def run_route_delay_job(
    spark: SparkSession,
    timetable_path: str,
    snapshot_dir: str,
    history_path: str,
    agency_id: str = CITY_AGENCY,
    run_time: dt.datetime | None = None,
) -> tuple[DataFrame, int]:
    """The delay job over files: timetable folder + newest trip-updates snapshot -> history.

    Picks the newest ``trip_updates_*.pb`` by the time in its name (landing
    time only breaks ties or stands in for an unparseable name), decodes it
    on an executor, computes the route delays and appends them to the
    history table (partitioned by run time, created if absent). The run time
    is fixed once, so every row and every action agree on it.

    Returns the result rows and the number of trip ids the timetable and the
    snapshot share. Without any snapshot nothing is written.
    """
    timetable = read_timetable_folder(spark, timetable_path)
    newest = newest_snapshot_path(list_snapshots(spark, snapshot_dir, TRIP_UPDATES)).collect()
    feed = decoded_entities(decode_snapshots(spark, [row.path for row in newest]))
    tables = timetable["routes"], timetable["trips"], timetable["agency"], feed
    if not newest:
        return route_delay_snapshot(*tables, agency_id, run_time=run_time), 0
    return append_route_delays(*tables, history_path, agency_id, run_time)


def decoded_feed_summary(decoded: DataFrame) -> DataFrame:
    """One row per decoded trip-update entity: ids, raw route, relationship, stop updates."""
    entities = trip_update_rows(decoded_entities(decoded))
    return entities.select(
        "file_name",
        "entity_id",
        F.col("trip.trip_id").alias("trip_id"),
        F.col("trip.route_id").alias("route_id"),
        F.col("trip.schedule_relationship").alias("schedule_relationship"),
        F.size(F.coalesce("stop_time_update", F.array())).alias("stop_updates"),
    )


# Entry points over stored tables: each takes (spark, base folder).


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def flatten_trip_updates_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return flatten_trip_updates(_t(spark, base, "feed_entities"))


def route_delay_snapshot_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Route delays of the newest stored snapshot, appended to a fresh history table."""
    tables = [_t(spark, base, name) for name in ("routes", "trips", "agency", "feed_entities")]
    return append_route_delays(*tables, scratch_path(spark, "delay-history"))[0]


def route_delay_buildup_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return route_delay_buildup(_t(spark, base, "feed_entities"))


def trip_overlap_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return trip_overlap(_t(spark, base, "trips"), _t(spark, base, "feed_entities"))


def trip_overlap_per_snapshot_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return trip_overlap_per_snapshot(_t(spark, base, "trips"), _t(spark, base, "feed_entities"))


def latest_trip_update_snapshot_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return latest_trip_update_snapshot(_t(spark, base, "feed_entities"))


def snapshot_catalog_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_catalog(_t(spark, base, "feed_entities"))


def unscheduled_feed_trips_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return unscheduled_feed_trips(_t(spark, base, "trips"), _t(spark, base, "feed_entities"))


def unknown_feed_routes_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return unknown_feed_routes(_t(spark, base, "routes"), _t(spark, base, "feed_entities"))


def distinct_trips_per_route_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return distinct_trips_per_route(_t(spark, base, "feed_entities"))


def route_delay_quantiles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return route_delay_quantiles(_t(spark, base, "feed_entities"))


def dedupe_replayed_snapshots_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed rows: a snapshot file landed twice keeps one copy of each row."""
    return _t(spark, base, "feed_entities").distinct()


def stop_network_components_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return stop_network_components(_t(spark, base, "feed_entities"))


def stop_delay_hotspots_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return stop_delay_hotspots(_t(spark, base, "feed_entities"))


# Reference SQL (DuckDB). It joins the timetable to the feed literally, trip
# row by trip row, as the delay job's definition states, and lets the fan-out
# weigh the routes.
_FLAT = r"""
WITH ent AS (
  SELECT DISTINCT ON (file_name, entity_id) * FROM feed_entities WHERE starts_with(file_name, 'trip_updates_')
), flat AS (
  SELECT file_name,
         make_timestamptz(CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 1, 4) AS INT),
                          CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 5, 2) AS INT),
                          CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 7, 2) AS INT),
                          CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 9, 2) AS INT),
                          CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 11, 2) AS INT),
                          CAST(substr(regexp_extract(file_name, '_([0-9]{14})\.pb$', 1), 13, 2) AS INT), 'UTC')
           AS snapshot_time,
         entity_id, trip.trip_id AS trip_id, trip.route_id AS raw_route_id,
         CASE WHEN regexp_matches(trip.route_id, '^[0-9]') THEN regexp_extract(trip.route_id, '^([0-9]+)', 1)
              ELSE trip.route_id END AS route_id,
         trip.schedule_relationship AS schedule_relationship, stop_time_update AS stu
  FROM ent
), obs AS (
  SELECT file_name, snapshot_time, entity_id, CAST(i - 1 AS INTEGER) AS stop_index, route_id, raw_route_id,
         trip_id, schedule_relationship,
         CASE WHEN stu[i].arrival IS NULL THEN NULL ELSE coalesce(stu[i].arrival.delay, 0) END AS delay
  FROM (SELECT *, unnest(range(1, len(stu) + 1)) AS i FROM flat WHERE len(stu) > 0)
)
"""

_NEWEST = _FLAT + """
, newest AS (SELECT file_name FROM flat ORDER BY snapshot_time DESC, file_name DESC LIMIT 1)
"""

FLATTEN_TRIP_UPDATES_SQL = _FLAT + """
SELECT file_name, snapshot_time, entity_id, stop_index, route_id, trip_id, schedule_relationship,
       CAST(delay AS INTEGER) AS delay FROM obs
"""

ROUTE_DELAY_SNAPSHOT_SQL = _NEWEST + """
, tt AS (
  SELECT r.route_id, r.route_short_name FROM routes r JOIN trips t ON r.route_id = t.route_id
  JOIN agency a ON r.agency_id = a.agency_id WHERE r.agency_id = '2'
)
SELECT route_short_name, avg(delay) AS avg_delay,
       CASE WHEN regexp_full_match(route_short_name, '[+-]?[0-9]+') AND TRY_CAST(route_short_name AS DOUBLE) < 100
            THEN 'tram' ELSE 'bus' END AS vehicle_type
FROM tt JOIN (SELECT * FROM obs WHERE file_name IN (SELECT file_name FROM newest)) o ON tt.route_id = o.route_id
GROUP BY route_short_name
"""

TRIP_OVERLAP_SQL = _NEWEST + """
SELECT count(*) AS common_trips FROM (
  SELECT DISTINCT trip_id FROM flat WHERE file_name IN (SELECT file_name FROM newest) AND len(stu) > 0
  INTERSECT SELECT trip_id FROM trips)
"""

TRIP_OVERLAP_PER_SNAPSHOT_SQL = _FLAT + """
SELECT file_name, snapshot_time, count(DISTINCT trip_id) FILTER (WHERE len(stu) > 0) AS feed_trips,
       count(DISTINCT trip_id) FILTER (WHERE len(stu) > 0 AND trip_id IN (SELECT trip_id FROM trips)) AS common_trips
FROM flat GROUP BY file_name, snapshot_time
"""

LATEST_TRIP_UPDATE_SNAPSHOT_SQL = _NEWEST + """
SELECT f.file_name, min(f.snapshot_time) AS snapshot_time,
       (SELECT max(file_modified) FROM feed_entities e WHERE e.file_name = f.file_name) AS landed,
       count(*) AS entities, CAST(sum(coalesce(len(stu), 0)) AS BIGINT) AS observations
FROM flat f WHERE f.file_name IN (SELECT file_name FROM newest) GROUP BY f.file_name
"""

SNAPSHOT_CATALOG_SQL = r"""
WITH d AS (SELECT file_name, entity_id, count(*) AS copies, max(file_modified) AS landed
           FROM feed_entities GROUP BY file_name, entity_id),
f AS (SELECT file_name, max(landed) AS landed, count(*) AS entities, max(copies) AS landings FROM d GROUP BY file_name),
t AS (SELECT *, regexp_extract(file_name, '^(.*)_([0-9]{14})\.pb$', 2) AS s FROM f)
SELECT file_name, regexp_extract(file_name, '^(.*)_([0-9]{14})\.pb$', 1) AS kind,
       make_timestamptz(CAST(substr(s, 1, 4) AS INT), CAST(substr(s, 5, 2) AS INT), CAST(substr(s, 7, 2) AS INT),
                        CAST(substr(s, 9, 2) AS INT), CAST(substr(s, 11, 2) AS INT), CAST(substr(s, 13, 2) AS INT),
                        'UTC') AS snapshot_time,
       landed,
       CAST(epoch(landed) - epoch(make_timestamptz(CAST(substr(s, 1, 4) AS INT), CAST(substr(s, 5, 2) AS INT),
            CAST(substr(s, 7, 2) AS INT), CAST(substr(s, 9, 2) AS INT), CAST(substr(s, 11, 2) AS INT),
            CAST(substr(s, 13, 2) AS INT), 'UTC')) AS BIGINT) AS lag_seconds,
       entities, landings
FROM t
"""

UNSCHEDULED_FEED_TRIPS_SQL = _FLAT + """
SELECT trip_id, count(DISTINCT file_name) AS snapshots, min(snapshot_time) AS first_seen,
       max(snapshot_time) AS last_seen, list_sort(list_distinct(list(schedule_relationship))) AS relationships
FROM flat WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips) GROUP BY trip_id
"""

UNKNOWN_FEED_ROUTES_SQL = _FLAT + """
SELECT route_id, count(*) AS observations, list_sort(list_distinct(list(raw_route_id))) AS raw_ids,
       count(DISTINCT file_name) AS snapshots
FROM obs WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes) GROUP BY route_id
"""

HOURLY_ROUTE_DELAY_SQL = _FLAT + """
SELECT date_trunc('hour', snapshot_time) AS window_start, route_id, count(*) AS observations,
       avg(delay) AS avg_delay
FROM obs GROUP BY ALL
"""

ROUTE_DELAY_HISTORY_SQL = _FLAT + """
, tt AS (
  SELECT r.route_id, r.route_short_name FROM routes r JOIN trips t ON r.route_id = t.route_id
  JOIN agency a ON r.agency_id = a.agency_id WHERE r.agency_id = '2'
)
SELECT route_short_name, avg(delay) AS avg_delay,
       CASE WHEN regexp_full_match(route_short_name, '[+-]?[0-9]+') AND TRY_CAST(route_short_name AS DOUBLE) < 100
            THEN 'tram' ELSE 'bus' END AS vehicle_type,
       o.snapshot_time AS timestamp
FROM tt JOIN obs o ON tt.route_id = o.route_id
GROUP BY route_short_name, o.snapshot_time
"""

TIMETABLE_FROM_ARCHIVE_SQL = """
SELECT t.route_id, t.trip_id, r.agency_id, nullif(r.route_short_name, '') AS route_short_name
FROM trips t JOIN routes r ON t.route_id = r.route_id JOIN agency a ON r.agency_id = a.agency_id
"""

FEED_DECODE_SNAPSHOTS_SQL = """
SELECT DISTINCT ON (file_name, entity_id) file_name, entity_id, coalesce(trip.trip_id, '') AS trip_id,
       coalesce(trip.route_id, '') AS route_id, coalesce(trip.schedule_relationship, 0) AS schedule_relationship,
       CAST(coalesce(len(stop_time_update), 0) AS INTEGER) AS stop_updates
FROM feed_entities WHERE starts_with(file_name, 'trip_updates_')
"""

STOP_DELAY_HOTSPOTS_SQL = _FLAT + """
, st AS (
  SELECT hour(snapshot_time) AS hour, stu[i].stop_id AS stop_id,
         CASE WHEN stu[i].arrival IS NULL THEN NULL ELSE coalesce(stu[i].arrival.delay, 0) END AS delay
  FROM (SELECT *, unnest(range(1, len(stu) + 1)) AS i FROM flat WHERE len(stu) > 0)
), agg AS (
  SELECT hour, stop_id, count(*) AS observations, avg(delay) AS avg_delay FROM st
  WHERE stop_id IS NOT NULL AND delay IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
)
SELECT CAST(hour AS INTEGER) AS hour, CAST(rn AS INTEGER) AS rank, stop_id, observations, avg_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY avg_delay DESC, stop_id) AS rn FROM agg) WHERE rn <= 5
"""

ROUTE_DELAY_BUILDUP_SQL = f"""
SELECT route_id, count(*) AS reports, avg(d0) AS start_delay, avg(d1) AS end_delay, sum(d1 - d0) / sum(i1 - i0) AS gain_per_stop
FROM (SELECT file_name, entity_id, route_id, arg_min(delay, stop_index) AS d0, arg_max(delay, stop_index) AS d1,
             min(stop_index) AS i0, max(stop_index) AS i1
      FROM ({FLATTEN_TRIP_UPDATES_SQL}) WHERE delay IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
GROUP BY route_id
"""
