"""Sentiment over time and by artist, from scored chart songs.

Input rows are chart songs: one row per accepted chart row with usable
lyrics, with ``year``, ``region``, ``artist``, ``entry_id`` and the four
score columns.  Means are computed from exact integer sums of the rounded
scores (compound has 4 places, shares 3), so they do not depend on the
order in which a distributed sum adds its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songmood.functions.numeric import scaled_long
from songmood.functions.text import match_key


def mean_of(c: str, places: int) -> Column:
    """Plain mean of a column rounded to ``places`` decimals, from an exact sum."""
    return F.sum(scaled_long(F.col(c), places)) / F.count(F.col(c)) / F.lit(float(10**places))


def sentiment_summary(songs: DataFrame, *keys: str) -> DataFrame:
    """n_songs and the four mean scores per ``keys``."""
    return songs.groupBy(*keys).agg(
        F.count("*").alias("n_songs"),
        mean_of("sentiment_neg", 3).alias("avg_neg"),
        mean_of("sentiment_neu", 3).alias("avg_neu"),
        mean_of("sentiment_pos", 3).alias("avg_pos"),
        mean_of("sentiment_compound", 4).alias("avg_compound"),
    )


def compound_summary(songs: DataFrame, *keys: str) -> DataFrame:
    return songs.groupBy(*keys).agg(
        F.count("*").alias("n_songs"), mean_of("sentiment_compound", 4).alias("avg_compound"))


def sentiment_by_decade(songs: DataFrame) -> DataFrame:
    four = songs.filter(F.col("year").rlike(r"^[0-9]{4}$"))
    return (four.withColumn("decade", F.concat(F.substring("year", 1, 3), F.lit("0s")))
            .groupBy("decade").agg(
                F.count("*").alias("n_songs"), mean_of("sentiment_compound", 4).alias("avg_compound"),
                F.min("year").alias("min_year"), F.max("year").alias("max_year")))


def sentiment_change_by_year(report: DataFrame) -> DataFrame:
    """Each report year with the closest earlier report year and the change.

    The window runs over the report, which has one row per year."""
    w = Window.orderBy(F.col("year").try_cast("int"), "year")
    return report.select(
        "year",
        F.lag("year").over(w).alias("prev_year"),
        "avg_compound",
        (F.col("avg_compound") - F.lag("avg_compound").over(w)).alias("delta_compound"),
    )


def rolling_sentiment_by_year(songs: DataFrame, span: int = 3) -> DataFrame:
    """Mean compound of the songs of years Y-span+1 .. Y for each song year Y.

    Per-year sums are fanned out to the ``span`` years whose window contains
    them and summed again: no window over the song rows.  Each year's own row
    carries its name, so the songs are read once."""
    per_year = (songs.filter(F.col("year").rlike(r"^[0-9]+$"))
                .groupBy("year").agg(F.count("*").alias("n"),
                                     F.sum(scaled_long(F.col("sentiment_compound"), 4)).alias("s")))
    number = F.col("year").try_cast("long")
    fanned = per_year.select(
        "year", F.explode(F.sequence(number, number + (span - 1))).alias("target"),
        "n", "s")
    own = F.when(number == F.col("target"), F.col("year"))
    windows = fanned.groupBy("target").agg(F.sum("n").alias("n_songs"), F.sum("s").alias("s"), F.collect_set(own).alias("years"))
    return windows.select(F.explode("years").alias("year"), "n_songs", "s").select(
        "year", "n_songs", (F.col("s") / F.col("n_songs") / F.lit(1e4)).alias("avg_compound"))


def top_songs_by_sentiment(songs: DataFrame, k: int = 10) -> DataFrame:
    """Per year the ``k`` songs with the greatest and the least compound
    (ties to the smaller entry_id).  ``row_number() <= k`` lets Spark keep
    only k rows per year and task before the shuffle."""
    c = scaled_long(F.col("sentiment_compound"), 4)
    ways = F.array(F.struct(F.lit("positive").alias("direction"), (-c).alias("place")),
                   F.struct(F.lit("negative").alias("direction"), c.alias("place")))
    both = songs.select("year", "entry_id", "title", "artist", F.col("sentiment_compound").alias("compound"), F.explode(ways).alias("way"))
    # A null compound comes last among the greatest and first among the least.
    order = [F.when(F.col("way.direction") == "positive", F.col("way.place").isNull()).otherwise(F.col("way.place").isNotNull()),
             F.col("way.place"), F.col("entry_id")]
    w = Window.partitionBy("year", "way.direction").orderBy(*order)
    return (both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("year", "way.direction", F.col("rank").cast("int").alias("rank"), "entry_id", "title", "artist", "compound"))


def sentiment_trend(songs: DataFrame) -> DataFrame:
    """(region, n_songs, n_years, slope, std_error): the least-squares change of
    compound per year, by region and over all (null region)."""
    x, y = F.col("year").try_cast("int"), F.col("sentiment_compound")
    dated = songs.filter(F.col("year").rlike(r"^[0-9]{4}$")).select("region", x.alias("x"), y.alias("y"))
    fits = dated.rollup("region").agg(
        F.count("*").alias("n_songs"), F.countDistinct("x").alias("n_years"), F.regr_slope("y", "x").alias("slope"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    left = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    sloped = F.col("n_years") > 1
    return fits.select("region", "n_songs", "n_years", F.when(sloped, F.col("slope")).alias("slope"),
                       F.when(sloped & (F.col("n_songs") > 2), F.sqrt(left / (F.col("n_songs") - 2) / F.col("sxx"))).alias("std_error"))


def sentiment_by_chart_rank(songs: DataFrame, chart: DataFrame) -> DataFrame:
    """(year, band, n_songs, avg_compound): songs by their place among all rows
    of their region and year in ``chart``, which lists the greatest hits first."""
    place = F.row_number().over(Window.partitionBy("region", "year").orderBy("entry_id"))
    band = F.when(place <= 10, "top 10").when(place <= 50, "top 50").otherwise("below")
    return compound_summary(songs.join(chart.select("entry_id", band.alias("band")), "entry_id"), "year", "band")


def artist_sentiment_summary(songs: DataFrame) -> DataFrame:
    return (songs.withColumn("artist_key", match_key(F.col("artist"))).groupBy("artist_key").agg(
        F.count("*").alias("n_songs"), F.countDistinct("year").alias("n_years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        mean_of("sentiment_compound", 4).alias("avg_compound")))


def artist_year_sentiment(songs: DataFrame) -> DataFrame:
    return compound_summary(songs.withColumn("artist_key", match_key(F.col("artist"))), "artist_key", "year")


def sentiment_class_counts_by_year(songs: DataFrame, threshold: float = 0.05) -> DataFrame:
    c = F.col("sentiment_compound")
    return songs.groupBy("year").agg(
        F.count(F.when(c >= threshold, 1)).alias("positive"),
        F.count(F.when((c > -threshold) & (c < threshold), 1)).alias("neutral"),
        F.count(F.when(c <= -threshold, 1)).alias("negative"))


def compound_histogram_by_year(songs: DataFrame, buckets: int = 20) -> DataFrame:
    """Counts per year in ``buckets`` equal buckets over [-1, 1]; 1 goes in the last."""
    per_unit = buckets / 2.0
    b = F.least(F.floor((F.col("sentiment_compound") + 1) * F.lit(per_unit)), F.lit(buckets - 1)).cast("int")
    return (songs.withColumn("bucket", b).groupBy("year", "bucket").agg(F.count("*").alias("songs"))
            .select("year", "bucket", (F.lit(-1.0) + F.col("bucket") / F.lit(per_unit)).alias("lower"), "songs"))


def approx_compound_quantiles_by_year(songs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per year from a mergeable quantile summary (rank error 1/accuracy)."""
    q = F.percentile_approx("sentiment_compound", [0.25, 0.5, 0.75], accuracy)
    return songs.groupBy("year").agg(F.count("*").alias("n_songs"), q.alias("q")).select(
        "year", "n_songs", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
