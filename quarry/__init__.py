"""quarry: Spark jobs for football-league statistics, public-transport delays,
game reviews and country populations.

Every job is a function from DataFrames (or paths) to a DataFrame, built
only from Spark's DataFrame, SQL and Structured Streaming APIs, so Catalyst
plans it and the work scales out with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
