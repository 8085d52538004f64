"""Clustering of films by the daily distribution of their first-week audience."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, when
from pyspark.sql.types import ArrayType

from marquee.functions.labels import FILM_KEY
from marquee.functions.timekeys import day_number
from marquee.operators.film_days import daily_audience
from marquee.schemas import DOUBLE, INT, LONG, schema_of
from marquee.store.scratch import keep
from marquee.store.snapshots import SnapshotTable

CENTRES_SCHEMA = schema_of(cluster=INT, films=LONG, centre=ArrayType(DOUBLE))
_FIRST_WEEK_OFFSETS = range(7)


def compute_first_week_shapes(raw: DataFrame) -> DataFrame:
    """Return films with an audience on each of their first seven days, with the daily shares as ``shape``."""
    film_days = (
        daily_audience(raw).filter(col("audience") > 0).withColumn("day", day_number())
    )
    with_age = film_days.withColumn(
        "age", col("day") - F.min("day").over(Window.partitionBy(FILM_KEY))
    )
    shares = [
        F.sum(when(col("age") == age, col("audience"))) / F.sum("audience")
        for age in _FIRST_WEEK_OFFSETS
    ]
    first_weeks = (
        with_age.filter(col("age") < len(_FIRST_WEEK_OFFSETS))
        .groupBy(FILM_KEY)
        .agg(
            F.min("dt").alias("first_dt"),
            F.sum("audience").alias("week_audience"),
            array(*shares).alias("shape"),
            count("*").alias("days"),
        )
    )
    return first_weeks.filter(col("days") == len(_FIRST_WEEK_OFFSETS)).drop("days")


def cluster_shapes(
    raw: DataFrame, centres: SnapshotTable, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign films to ``num_clusters`` clusters using k-means and publish the centres.

    A centre is the mean shape of its films, and ``distance`` is a film's squared distance from its cluster centre.
    """
    shapes = keep(compute_first_week_shapes(raw))
    if shapes.select(F.min("shape") < F.max("shape")).first()[0]:
        points = shapes.withColumn("features", array_to_vector(col("shape")))
        assigned = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster")
            .fit(points)
            .transform(points)
        )
    else:
        # k-means fails with fewer than two distinct points.
        assigned = shapes.withColumn("cluster", lit(0))

    mean_shape = array(*(avg(col("shape")[age]) for age in _FIRST_WEEK_OFFSETS))
    centres.publish(
        assigned.groupBy("cluster").agg(
            count("*").alias("films"), mean_shape.alias("centre")
        )
    )
    distance = sum(
        (col("shape")[age] - col("centre")[age]) ** 2 for age in _FIRST_WEEK_OFFSETS
    )
    with_centres = assigned.join(broadcast(centres.read()), "cluster")
    return with_centres.select(
        FILM_KEY, "first_dt", "week_audience", "cluster", distance.alias("distance")
    )
