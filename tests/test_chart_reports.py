"""Reports over charted songs against plain computations on the same tables."""

import pytest

from songmood.operators.trends import rolling_sentiment_by_year
from songmood.plans import catalog_jobs, chart_jobs
from songmood.plans.inputs import Inputs


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def songs(spark, tables):
    return chart_jobs.chart_songs(Inputs(spark, tables)).toPandas()


def test_trend_is_the_least_squares_line(spark, tables, songs):
    import numpy as np

    dated = songs[songs.year.str.fullmatch("[0-9]{4}")]
    for r in chart_jobs.sentiment_trend(spark, tables).collect():
        part = dated if r.region is None else dated[dated.region == r.region]
        x, y = part.year.astype(int).to_numpy(), part.sentiment_compound.to_numpy()
        assert (r.n_songs, r.n_years) == (len(x), len(set(x)))
        slope, start = np.polyfit(x - 2000, y, 1)
        error = np.sqrt(((y - slope * (x - 2000) - start) ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
        assert (r.slope, r.std_error) == (pytest.approx(slope, abs=1e-9), pytest.approx(error))


def test_rank_bands_hold_all_songs(spark, tables, songs):
    chart = chart_jobs.read_chart(spark, tables).toPandas().sort_values("entry_id")
    place = chart.groupby(["region", "year"], dropna=False).cumcount() + 1
    band = dict(zip(chart.entry_id, place.map(lambda p: "top 10" if p <= 10 else "top 50" if p <= 50 else "below")))
    expected = songs.groupby(["year", songs.entry_id.map(band)]).sentiment_compound.agg(["size", "mean"])
    got = {(r.year, r.band): (r.n_songs, r.avg_compound) for r in chart_jobs.sentiment_by_chart_rank(spark, tables).collect()}
    assert got == {k: (v["size"], pytest.approx(v["mean"])) for k, v in expected.iterrows()}


def test_decade_words_add_up_the_years(spark, tables):
    years = chart_jobs.word_frequency_by_year(spark, tables).filter("year rlike '^[0-9]{4}$'").toPandas()
    sums = years.groupby([years.year.str[:3] + "0s", "word"]).occurrences.sum()
    rows = chart_jobs.decade_top_words(spark, tables).collect()
    for decade in {r.decade for r in rows}:
        expected = sorted(((-n, w) for w, n in sums[decade].items()))[:10]
        assert [(-r.occurrences, r.word) for r in sorted(rows, key=lambda r: r["rank"]) if r.decade == decade] == expected
    assert all(0 < r.share < 1 for r in rows)


def test_charted_sections_match_the_sections_of_their_pages(spark, tables, songs):
    found = catalog_jobs.section_sentiment(spark, tables).toPandas()
    found["kind"] = found.tag.str.lower().str.replace(r"[0-9\s]+$", "", regex=True)
    both = songs.merge(found[found.kind.isin(["chorus", "verse", "bridge"])], on="lyric_id")
    expected = both.groupby(["year", "kind"]).agg(songs=("entry_id", "nunique"), n=("compound", "size"), mean=("compound", "mean"))
    got = {(r.year, r.kind): tuple(r)[2:] for r in chart_jobs.section_sentiment_by_tag_and_year(spark, tables).collect()}
    assert got == {k: (v.songs, v.n, pytest.approx(v["mean"])) for k, v in expected.iterrows()}


def test_years_of_any_length_have_a_moving_average(spark):
    rows = [("1999", 0.5), ("2001", 0.1), ("99999999999", 0.3), ("9" * 30, 0.3), ("x", 0.3)]
    got = rolling_sentiment_by_year(spark.createDataFrame(rows, "year string, sentiment_compound double")).collect()
    assert {r.year: (r.n_songs, round(r.avg_compound, 6)) for r in got} == {"1999": (1, 0.5), "2001": (2, 0.3), "99999999999": (1, 0.3)}
