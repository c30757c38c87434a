"""Times when an artist releases several songs in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songmood.operators.catalog import with_keys

DAY_MICROS = 86_400_000_000
GAP_DAYS = 7


def release_bursts(events: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """(artist_key, first_release, last_release, releases, songs) of each run of two
    or more releases of an artist with less than ``gap_days`` (1 or more) between neighbours.

    ``events`` has distinct events with title, artist and released_at. Releases
    of one day belong together, so bursts are formed from an artist's days:
    even one with millions of releases has few of these.
    """
    keyed = with_keys(events).select("artist_key", "title_key", "released_at", F.floor(F.unix_micros("released_at") / DAY_MICROS).alias("day"))
    days = keyed.groupBy("artist_key", "day").agg(F.min("released_at").alias("first"), F.max("released_at").alias("last"))
    order = Window.partitionBy("artist_key").orderBy("day")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= gap_days * DAY_MICROS
    bursts = (days.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
              .select("artist_key", "day", F.sum("begins").over(order).alias("burst")))
    return (keyed.join(bursts, ["artist_key", "day"]).groupBy("artist_key", "burst")
            .agg(F.min("released_at").alias("first_release"), F.max("released_at").alias("last_release"),
                 F.count("*").alias("releases"), F.countDistinct("title_key").alias("songs"))
            .filter("releases > 1").drop("burst"))
