"""Nearest places on a sphere, found in a grid instead of by comparing all pairs.

Points on the unit sphere are put into boxes of a cube around it, so neither the
180th meridian nor the poles need care. Boxes are refined step by step, each into 64.
At every step a point keeps only the boxes that could hold its nearest place: those
whose nearest corner is no farther than the farthest corner of some other box. A few
boxes are left for each point however places are spread, and only the places in them
are measured.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed

EARTH_RADIUS_KM = 6371.0
#: Steps of refinement at most; boxes are then 200 m wide on earth.
MOST_STEPS = 8


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of the earth's size between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    inner = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Adds x, y and z of the position in ``latitude`` and ``longitude``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _box(step: int) -> Column:
    """The number of the box that holds a position after ``step`` refinements."""
    n = 4**step
    x, y, z = (F.least(F.floor((F.col(c) + 1) / 2 * n), F.lit(n - 1)) for c in "xyz")
    return ((x * n + y) * n + z).cast("long")


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct position in ``points``, the nearest of ``places``.

    Both have columns latitude and longitude in degrees; ``places`` also has
    ``label``. Returns latitude, longitude, label and distance_km. Ties go to the
    smallest label. Positions with a NULL are left out, and without any place there
    are no rows.
    """
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # Only the smallest label of a position can win, however many places share it.
    found = _on_sphere(places.where(known).groupBy("latitude", "longitude").agg(F.min("label").alias("label")))
    found = checkpointed(found)
    steps = min(MOST_STEPS, 1 + ceil(log(max(found.count(), 2), 16)))
    left = _on_sphere(points.where(known).select("latitude", "longitude").distinct()).withColumn("box", F.lit(0).cast("long"))
    for step in range(1, steps + 1):
        corners = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "xyz"]
        boxes = found.groupBy(_box(step - 1).alias("box"), _box(step).alias("inner")).agg(*corners)
        # The first step has 64 boxes at most.
        met = left.join(F.broadcast(boxes) if step == 1 else boxes, "box")
        near = sum(F.pow(F.greatest(F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}"), F.lit(0.0)), 2) for c in "xyz")
        far = sum(F.pow(F.greatest(F.abs(F.col(c) - F.col(f"min_{c}")), F.abs(F.col(c) - F.col(f"max_{c}"))), 2) for c in "xyz")
        bound = F.min("far").over(Window.partitionBy("latitude", "longitude"))
        met = met.withColumns({"near": near, "far": far}).withColumn("bound", bound)
        # A little slack, so that rounding never drops a box.
        left = met.where(F.col("near") <= F.col("bound") * 1.000001 + 1e-14).select("latitude", "longitude", "x", "y", "z", F.col("inner").alias("box"))
    inside = found.select(_box(steps).alias("box"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "label")
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    best = left.join(inside, "box").groupBy("latitude", "longitude").agg(F.min(F.struct(distance.alias("distance_km"), "label")).alias("best"))
    return best.select("latitude", "longitude", "best.label", "best.distance_km")
