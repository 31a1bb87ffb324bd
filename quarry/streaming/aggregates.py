"""Streaming aggregates kept current as files arrive.

League statistics and the dashboard's per-vehicle-type mean are small
keyed aggregates: the state store keeps mergeable sums and counts per key,
and after every batch the complete (small) result overwrites the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import half_up
from quarry.plans import leagues
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.streaming.runner import run_to_completion, table_stream


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_league_stats(lines_stream: DataFrame, output_path: str, checkpoint: str, max_weight: int = 100,
                       available_now: bool = True):
    """League statistics over a stream of export lines; output rewritten after each batch."""
    players = leagues.parse_player_lines(lines_stream).where(F.col("weight") < max_weight)
    sums = players.groupBy("league_id").agg(
        F.sum(F.col("wage").cast("long")).alias("sum_wage"),
        F.sum(F.col("age").cast("long")).alias("sum_age"),
        F.count(F.lit(1)).alias("count_players"),
    )
    stats = sums.select(
        "league_id",
        half_up("sum_wage", "count_players").alias("avg_wage"),
        half_up("sum_age", "count_players").alias("avg_age"),
        "count_players",
    )
    writer = stats.writeStream.outputMode("complete").foreachBatch(_overwrite(output_path))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_delay_by_vehicle_type(history_stream: DataFrame, output_path: str, checkpoint: str,
                                available_now: bool = True):
    """Unweighted mean stored delay per vehicle type over a stream of history rows."""
    means = history_stream.groupBy("vehicle_type").agg(F.avg("avg_delay").alias("avg_delay"))
    writer = means.writeStream.outputMode("complete").foreachBatch(_overwrite(output_path))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def league_stats_incremental_from_tables(spark: SparkSession, base: str) -> DataFrame:
    schema = read_table(spark, base, "player_lines").schema
    out = scratch_path(spark, "league-stats-stream")
    run_to_completion(
        start_league_stats(table_stream(spark, base, "player_lines.parquet", schema), out,
                           scratch_path(spark, "league-stats-checkpoint"))
    )
    return spark.read.parquet(out)


def delay_by_vehicle_type_stream_from_tables(spark: SparkSession, base: str) -> DataFrame:
    schema = read_table(spark, base, "delay_history").schema
    out = scratch_path(spark, "vehicle-type-stream")
    run_to_completion(
        start_delay_by_vehicle_type(table_stream(spark, base, "delay_history.parquet", schema), out,
                                    scratch_path(spark, "vehicle-type-checkpoint"))
    )
    return spark.read.parquet(out).orderBy("vehicle_type")
