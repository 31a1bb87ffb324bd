"""How well the timetable is served: punctuality, cancellations, disruptions, feed faults.

A trip run is one trip on one service day. The feed reports it again in every
snapshot; its newest report decides what became of it.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import normalize_route_id, snapshot_time, utc_date
from quarry.plans import transit
from quarry.session import stored_table
from quarry.sources import read_table
from quarry.sources.feed import decode_snapshots, decoded_entities, list_snapshots

SCHEDULED, ADDED, UNSCHEDULED, CANCELLED = range(4)
DAY_SECONDS = 86_400


def route_punctuality_share(feed: DataFrame, within: int = 60) -> DataFrame:
    """Per route and UTC day of the snapshot: arrivals, and how many were within ``within`` seconds of schedule.

    Arrivals are counted inside each entity, so stop updates are never shuffled.
    """
    known = F.filter("delays", lambda delay: delay.isNotNull())
    counts = transit.trip_update_entities(feed).select(
        "route_id", utc_date("snapshot_time").alias("day"), F.size(known).alias("n"),
        F.size(F.filter(known, lambda delay: delay.between(-within, within))).alias("on_time"),
    )
    sums = counts.where(F.col("n") > 0).groupBy("route_id", "day").agg(F.sum("n").alias("arrivals"), F.sum("on_time").alias("on_time"))
    return sums.withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))


def newest_run_reports(feed: DataFrame, *more: str) -> DataFrame:
    """Each trip run's newest report: trip_id, start_date, route_id, schedule_relationship, start_time and columns ``more``.

    Of one snapshot's reports on a run, the greatest entity id decides.
    """
    report = F.struct(
        snapshot_time("file_name").alias("at"), "entity_id", F.col("trip.route_id").alias("route_id"),
        F.coalesce("trip.schedule_relationship", F.lit(SCHEDULED)).alias("schedule_relationship"), F.col("trip.start_time").alias("start_time"), *more,
    )
    rows = transit.trip_update_rows(feed).where(F.col("trip.trip_id").isNotNull())
    newest = rows.groupBy(F.col("trip.trip_id").alias("trip_id"), F.col("trip.start_date").alias("start_date")).agg(F.max(report).alias("r"))
    return newest.select("trip_id", "start_date", normalize_route_id("r.route_id").alias("route_id"), "r.schedule_relationship", "r.start_time", *(f"r.{c}" for c in more))


def cancelled_trips_per_route(feed: DataFrame) -> DataFrame:
    """Per route and service day: trip runs, how many were cancelled or extra, and the cancelled share of planned ones."""
    relation = F.col("schedule_relationship")
    counts = newest_run_reports(feed).groupBy("route_id", "start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(relation == CANCELLED).alias("cancelled"),
        F.count_if(relation.isin(ADDED, UNSCHEDULED)).alias("extra"),
    )
    return counts.withColumn("cancelled_share", F.try_divide("cancelled", F.col("trips") - F.col("extra")))


def _clock_seconds(text: str) -> Column:
    """Seconds of a H:MM:SS time, whose hours may exceed 23; NULL for any other text."""
    part = [F.regexp_extract(text, "^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$", k).try_cast("long") for k in (1, 2, 3)]
    return part[0] * 3600 + part[1] * 60 + part[2]


def cancelled_trip_waits(feed: DataFrame, trips: DataFrame) -> DataFrame:
    """For every cancelled trip run, the next one of its route and direction that ran, and the wait for it.

    Runs without a readable start time, and trips that the timetable lacks, are left out.
    """
    planned = trips.select("trip_id", "route_id", "direction_id").distinct()
    runs = newest_run_reports(feed).drop("route_id").withColumn("start", _clock_seconds("start_time")).where(F.col("start").isNotNull())
    cancelled = F.col("schedule_relationship") == CANCELLED
    # From the last start back to the first, the earliest run so far is the next one.
    following = Window.partitionBy("route_id", "direction_id", "start_date").orderBy(F.col("start").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ran = F.min(F.when(~cancelled, F.struct("start", "trip_id"))).over(following)
    return runs.join(planned, "trip_id").withColumn("next", ran).where(cancelled).select(
        "trip_id", "start_date", "route_id", "direction_id", F.col("next.trip_id").alias("next_trip_id"),
        (F.col("next.start") - F.col("start")).alias("wait_seconds"),
    )


# ---------------------------------------------------------------- journeys


def next_arrivals(rides: DataFrame, reached: DataFrame) -> DataFrame:
    """Where rides lead that can be boarded since the last round: stop_id, found.

    ``reached`` has each stop's time ``at`` and the one known before, ``was``. A call that
    left late enough for the earlier time has been followed already. Rides stay where
    they are as long as the improved stops are few enough for Spark to send them there.
    """
    improved = reached.where(F.coalesce(F.col("at") < F.col("was"), F.lit(True))).select(F.col("stop_id").alias("board"), "at", "was")
    leaves = F.col("call.departure")
    boarded = rides.select("calls", F.posexplode("calls").alias("k", "call")).join(improved, F.col("call.stop_id") == F.col("board")).where(
        (leaves >= F.col("at")) & F.coalesce(leaves < F.col("was"), F.lit(True)))
    later = boarded.select(leaves.alias("since"), F.explode(F.slice("calls", F.col("k") + 2, F.size("calls"))).alias("call"))
    return later.where(F.col("call.arrival") >= F.col("since")).groupBy(F.col("call.stop_id").alias("stop_id")).agg(F.min("call.arrival").alias("found"))


def earliest_arrivals(feed: DataFrame, start: dt.datetime, origin: str | None = None) -> DataFrame:
    """From one stop and time, when every other stop can be reached first with the trips as they ran.

    Passengers may change as often as they like, which takes no time. ``origin`` is
    by default the stop that most trips call at. Every round takes all trips that the
    last one made reachable, so there are as many rounds as the longest journey has trips.
    """
    calls = F.transform(F.filter("stop_time_update", lambda call: call["stop_id"].isNotNull()), lambda call: F.struct(
        call["stop_id"].alias("stop_id"), call["arrival"]["time"].alias("arrival"), call["departure"]["time"].alias("departure")))
    ran = newest_run_reports(feed.withColumn("stop_time_update", calls), "stop_time_update").where(F.col("schedule_relationship") != CANCELLED)
    rides = stored_table(ran.select(F.col("stop_time_update").alias("calls")), "rides")
    if origin is None:
        busiest = rides.select(F.explode("calls.stop_id").alias("stop_id")).groupBy("stop_id").count().orderBy(F.desc("count"), "stop_id").first()
        if busiest is None:
            return feed.sparkSession.createDataFrame([], "stop_id string, earliest_arrival timestamp")
        origin = busiest.stop_id
    first = feed.sparkSession.createDataFrame([(origin, int(start.timestamp()), None)], "stop_id string, at long, was long")
    reached = stored_table(first, "reached")
    while not reached.where("was IS NULL OR at < was").isEmpty():
        met = reached.select("stop_id", F.col("at").alias("was")).join(next_arrivals(rides, reached), "stop_id", "full")
        reached = stored_table(met.select("stop_id", F.least("was", "found").alias("at"), "was"), "reached")
    return reached.select("stop_id", F.timestamp_seconds("at").alias("earliest_arrival"))


# ---------------------------------------------------------------- feed faults


def feed_rule_violations(feed: DataFrame, trips: DataFrame) -> DataFrame:
    """Each trip report that breaks a rule of the feed format or contradicts the timetable.

    One row per entity and rule, with how many of its stop updates break it (1 for
    rules on the whole report). A comparison with NULL breaks nothing.
    """
    columns = ["file_name", "entity_id", F.col("trip.trip_id").alias("trip_id"),
               F.coalesce("trip.schedule_relationship", F.lit(SCHEDULED)).alias("relation"), F.col("stop_time_update").alias("stops")]
    entities = transit.trip_update_rows(feed).select(*columns).distinct()
    known = trips.select("trip_id").distinct().withColumn("known", F.lit(True))
    met = entities.join(known, "trip_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))

    def broken(rule) -> Column:
        steps = F.transform("stops", lambda stop, k: F.when(k > 0, F.coalesce(rule(stop, F.get("stops", k - 1)), F.lit(False))).otherwise(False))
        return F.size(F.filter(F.coalesce(steps, F.array().cast("array<boolean>")), lambda x: x))

    own = F.filter("stops", lambda stop: stop["departure"]["time"] < stop["arrival"]["time"])
    relation, empty = F.col("relation"), F.size(F.coalesce(F.col("stops.stop_id"), F.array().cast("array<string>"))) == 0
    breaches = {
        "stop_order": broken(lambda stop, last: stop["stop_sequence"] <= last["stop_sequence"]),
        "time_order": broken(lambda stop, last: stop["arrival"]["time"] < last["arrival"]["time"]),
        "repeated_stop": broken(lambda stop, last: stop["stop_id"] == last["stop_id"]),
        "early_departure": F.size(F.coalesce(own, F.slice(own, 1, 0))),
        "no_stops": (empty & (relation != CANCELLED)).cast("int"),
        "unknown_trip": (relation.isin(SCHEDULED, CANCELLED) & F.col("trip_id").isNotNull() & ~F.col("known")).cast("int"),
        "known_trip": ((relation == ADDED) & F.col("known")).cast("int"),
    }
    found = F.array(*(F.struct(F.lit(rule).alias("rule"), n.cast("long").alias("breaches")) for rule, n in breaches.items()))
    return met.select("file_name", "entity_id", F.inline(found)).where(F.col("breaches") > 0)


def rule_counts(violations: DataFrame) -> DataFrame:
    """How many trip reports break each rule."""
    return violations.groupBy("rule").agg(F.count(F.lit(1)).alias("entities"))


# ---------------------------------------------------------------- disruptions


class DisruptionImpact(NamedTuple):
    """What :func:`disruption_impact` found."""

    routes: DataFrame  # route_id, observations, delay_during, delay_usual, extra_delay
    damaged: int


def disruption_impact(spark: SparkSession, snapshot_dir: str, start: dt.datetime, end: dt.datetime) -> DisruptionImpact:
    """How much later each route ran from ``start`` to ``end`` than in the same hours of other days.

    The period may last a day at most. Only snapshot files of the compared hours are
    opened; those that don't decode are left out and counted.
    """
    if not dt.timedelta(0) < end - start <= dt.timedelta(days=1):
        raise ValueError("a disruption must last more than nothing and a day at most")
    since = F.unix_seconds("snapshot_time") - F.lit(int(start.timestamp()))
    length = int((end - start).total_seconds())
    listed = list_snapshots(spark, snapshot_dir, transit.TRIP_UPDATES).where(F.pmod(since, F.lit(DAY_SECONDS)) < length)
    seen = Observation("compared files")
    decoded = decode_snapshots(spark, [row.path for row in listed.select("path").collect()])
    decoded = decoded.observe(seen, F.count_if(F.col("error").isNotNull()).alias("damaged"))
    delays = transit.trip_update_entities(decoded_entities(decoded)).select(
        "route_id", since.between(0, length - 1).alias("during"), F.explode("delays").alias("delay")).where("delay is not null")
    sums = delays.groupBy("route_id", "during").agg(F.count("delay").alias("n"), F.sum("delay").alias("s"))
    stored = stored_table(sums, "disruption")
    pick = lambda column, during: F.sum(F.when(F.col("during") == during, F.col(column)))
    routes = stored.groupBy("route_id").agg(
        pick("n", True).alias("observations"), (pick("s", True) / pick("n", True)).alias("delay_during"),
        (pick("s", False) / pick("n", False)).alias("delay_usual"),
    ).where(F.col("observations") > 0)
    return DisruptionImpact(routes.withColumn("extra_delay", F.col("delay_during") - F.col("delay_usual")), seen.get["damaged"])


# Entry points over stored tables: each takes (spark, base folder).


def route_punctuality_share_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return route_punctuality_share(read_table(spark, base, "feed_entities"))


def cancelled_trips_per_route_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return cancelled_trips_per_route(read_table(spark, base, "feed_entities"))


def cancelled_trip_waits_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return cancelled_trip_waits(read_table(spark, base, "feed_entities"), read_table(spark, base, "trips"))


def earliest_arrivals_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Journeys from the busiest stop, from the start of 2 March 2026 on."""
    return earliest_arrivals(read_table(spark, base, "feed_entities"), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))


def feed_rule_violations_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return feed_rule_violations(read_table(spark, base, "feed_entities"), read_table(spark, base, "trips"))


# Reference SQL (DuckDB).
ROUTE_PUNCTUALITY_SHARE_SQL = f"""
SELECT route_id, CAST(snapshot_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS arrivals,
       count(*) FILTER (delay BETWEEN -60 AND 60) AS on_time, count(*) FILTER (delay BETWEEN -60 AND 60) / count(*) AS on_time_share
FROM ({transit.FLATTEN_TRIP_UPDATES_SQL}) WHERE delay IS NOT NULL GROUP BY ALL
"""

_RUNS_SQL = transit._FLAT + """
, runs AS (
  SELECT flat.trip_id, ent.trip.start_date AS start_date, flat.route_id, coalesce(flat.schedule_relationship, 0) AS relation, ent.trip.start_time AS start_time
  FROM flat JOIN ent USING (file_name, entity_id) WHERE flat.trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flat.trip_id, ent.trip.start_date ORDER BY snapshot_time DESC NULLS LAST, entity_id DESC) = 1
)
"""

CANCELLED_TRIPS_PER_ROUTE_SQL = _RUNS_SQL + """
SELECT route_id, start_date, count(*) AS trips, count(*) FILTER (relation = 3) AS cancelled, count(*) FILTER (relation IN (1, 2)) AS extra,
       count(*) FILTER (relation = 3) / nullif(count(*) FILTER (relation NOT IN (1, 2)), 0) AS cancelled_share
FROM runs GROUP BY ALL
"""

CANCELLED_TRIP_WAITS_SQL = _RUNS_SQL + """
, timed AS (
  SELECT DISTINCT r.trip_id, r.start_date, t.route_id, t.direction_id, relation,
         CAST(split_part(start_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(start_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(start_time, ':', 3) AS BIGINT) AS start
  FROM runs r JOIN trips t USING (trip_id) WHERE regexp_full_match(start_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
)
SELECT c.trip_id, c.start_date, c.route_id, c.direction_id, n.trip_id AS next_trip_id, n.start - c.start AS wait_seconds
FROM timed c LEFT JOIN timed n ON n.relation <> 3 AND n.route_id IS NOT DISTINCT FROM c.route_id AND n.direction_id IS NOT DISTINCT FROM c.direction_id
  AND n.start_date IS NOT DISTINCT FROM c.start_date AND n.start >= c.start
WHERE c.relation = 3 QUALIFY row_number() OVER (PARTITION BY c.trip_id, c.start_date ORDER BY n.start, n.trip_id) = 1
"""

FEED_RULE_VIOLATIONS_SQL = transit._FLAT + """
, steps AS (
  SELECT file_name, entity_id, stu[i] AS s, CASE WHEN i > 1 THEN stu[i - 1] END AS p
  FROM (SELECT *, unnest(range(1, len(stu) + 1)) AS i FROM flat WHERE len(stu) > 0)
), reports AS (
  SELECT file_name, entity_id, trip_id, coalesce(schedule_relationship, 0) AS relation, coalesce(len(stu), 0) AS n, trip_id IN (SELECT trip_id FROM trips) AS known FROM flat
), found AS (
  SELECT file_name, entity_id, 'stop_order' AS rule, count(*) AS breaches FROM steps WHERE s.stop_sequence <= p.stop_sequence GROUP BY ALL
  UNION ALL SELECT file_name, entity_id, 'time_order', count(*) FROM steps WHERE s.arrival.time < p.arrival.time GROUP BY ALL
  UNION ALL SELECT file_name, entity_id, 'repeated_stop', count(*) FROM steps WHERE s.stop_id = p.stop_id GROUP BY ALL
  UNION ALL SELECT file_name, entity_id, 'early_departure', count(*) FROM steps WHERE s.departure.time < s.arrival.time GROUP BY ALL
  UNION ALL SELECT file_name, entity_id, 'no_stops', 1 FROM reports WHERE n = 0 AND relation <> 3
  UNION ALL SELECT file_name, entity_id, 'unknown_trip', 1 FROM reports WHERE relation IN (0, 3) AND NOT known
  UNION ALL SELECT file_name, entity_id, 'known_trip', 1 FROM reports WHERE relation = 1 AND known
)
SELECT * FROM found
"""
