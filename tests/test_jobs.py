"""Job-level laws: round trips, idempotence, counts that must agree."""

import pytest
from pyspark.sql import functions as F

from songmood.plans import catalog_jobs, chart_jobs, corpus_jobs, graph_jobs, playlist_jobs
from songmood.plans.inputs import Inputs
from songmood.operators.corpus import explode_songs, nest_by_year
from songmood.sources.corpus import read_corpus_json, write_corpus_json


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_report_counts_match_lookup_coverage(spark, tables):
    report = {r.year: r.n_songs for r in chart_jobs.yearly_sentiment_report(spark, tables).collect()}
    cov = {r.year: r for r in chart_jobs.lyrics_lookup_coverage(spark, tables).collect()}
    for year, n in report.items():
        assert cov[year].with_lyrics == n
    for r in cov.values():
        assert r.with_lyrics <= r.matched <= r.chart_rows - r.rejected


def test_region_and_histogram_sum_to_report(spark, tables):
    report = {r.year: r.n_songs for r in chart_jobs.yearly_sentiment_report(spark, tables).collect()}
    by_region = chart_jobs.region_sentiment_by_year(spark, tables).groupBy("year").agg(F.sum("n_songs").alias("n"))
    assert {r.year: r.n for r in by_region.collect()} == report
    hist = chart_jobs.compound_histogram_by_year(spark, tables).groupBy("year").agg(F.sum("songs").alias("n"))
    assert {r.year: r.n for r in hist.collect()} == report
    classes = chart_jobs.sentiment_class_counts_by_year(spark, tables).collect()
    assert {r.year: r.positive + r.neutral + r.negative for r in classes} == report


def test_corpus_round_trip(spark, tables, tmp_out):
    built = corpus_jobs.build_corpus(spark, tables)
    path = f"{tmp_out}/corpus"
    write_corpus_json(built, path)
    write_corpus_json(built, path)  # a second write replaces the first
    back = read_corpus_json(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, built.collect()))
    # Exploding and nesting again in list order gives the same rows.
    flat = built.select("year", F.posexplode("songs").alias("position", "s")).select(
        "year", "position", "s.title", "s.artist", "s.lyrics")
    again = nest_by_year(flat, ["position"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, built.collect()))


def test_nest_then_explode_keeps_songs(spark, tables):
    songs = corpus_jobs.explode_songs(spark, tables)
    nested = corpus_jobs.nest_by_year(spark, tables)
    assert nested.select(F.sum(F.size("songs"))).first()[0] == songs.count()


def test_search_index_documents_unique_and_rerun_safe(spark, tables):
    # Results are reads of the written index; collect each before the next write replaces it.
    a = corpus_jobs.write_search_index(spark, tables).collect()
    b = corpus_jobs.write_search_index(spark, tables).collect()
    assert len(a) == len({r.doc_key for r in a}) == corpus_jobs.explode_songs(spark, tables).count()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_refresh_is_idempotent(spark, tables):
    # Results are reads of the written table; collect each before the next run replaces it.
    first = corpus_jobs.refresh_current(spark, tables).collect()
    second = corpus_jobs.refresh_current(spark, tables).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(first) == len({(r.year, r.title, r.artist) for r in first})
    assert any(r.source == "playlist" for r in first)


def test_profile_rows_per_page(spark, tables):
    prof = catalog_jobs.sentiment_profile(spark, tables).groupBy("lyric_id").count()
    words = catalog_jobs.split_words(spark, tables).groupBy("lyric_id").agg(F.count("*").alias("w"))
    joined = prof.join(words, "lyric_id", "left").select("count", F.coalesce("w", F.lit(0)).alias("w"))
    assert joined.filter(F.col("count") != F.col("w") + 1).count() == 0


def _components_brute_force(credits):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    import re
    for credit in credits:
        names = [re.sub(r"[^\w]+|_", " ", n.lower()).strip() for n in re.split(r" featuring | & ", credit)]
        names = [n for n in names if n]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            ra, rb = find(names[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark, tables):
    credits = [r.artist for r in spark.read.parquet(f"{tables}/lyrics_catalog.parquet").select("artist").collect()]
    want = _components_brute_force(credits)
    got = {r.artist_key: r.component for r in graph_jobs.artist_collaboration_components(spark, tables).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, tables):
    from songmood.operators import vocabulary
    from songmood.plans.chart_jobs import chart_rows_with_lyrics, usable_pages
    from songmood.operators.catalog import KEYS

    inp = Inputs(spark, tables)
    exact = (vocabulary.year_token_counts(chart_rows_with_lyrics(inp), usable_pages(inp), KEYS)
             .groupBy("year").agg(F.count("*").alias("d")))
    est = {r.year: r.distinct_est for r in chart_jobs.approx_distinct_words_by_year(spark, tables).collect()}
    for r in exact.collect():
        assert abs(est[r.year] - r.d) <= 0.05 * r.d


def test_approx_top_words_within_bounds(spark, tables):
    from songmood.operators.cleaning import clean_lyrics
    from songmood.operators.tokens import token_array

    pages = clean_lyrics(spark.read.parquet(f"{tables}/lyrics_catalog.parquet"))
    counts = pages.select(F.explode(token_array(F.col("lyrics"))).alias("t")).groupBy(F.lower("t").alias("t")).count()
    exact = {r.t: r["count"] for r in counts.collect()}
    n = sum(exact.values())
    top = chart_jobs.approx_top_words(spark, tables).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.est_count - exact[r.token]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {t for t, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.token for r in top}


def test_quantiles_are_song_compounds(spark, tables):
    q = chart_jobs.approx_compound_quantiles_by_year(spark, tables).collect()
    songs = chart_jobs.chart_songs(Inputs(spark, tables))
    by_year = {}
    for r in songs.select("year", "sentiment_compound").collect():
        by_year.setdefault(r.year, []).append(r.sentiment_compound)
    for r in q:
        values = sorted(by_year[r.year])
        n = len(values)
        for frac, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - frac * n) for k in ranks) <= max(0.01 * n, 1) + 1


def test_playlist_churn_first_snapshot(spark, tables):
    churn = playlist_jobs.playlist_churn(spark, tables).collect()
    firsts = [r for r in churn if r.prev_snapshot_id is None]
    assert firsts and all(r.removed == 0 for r in firsts)


def test_section_kinds_cover_all_sections(spark, tables):
    sections = catalog_jobs.section_sentiment(spark, tables)
    kinds = catalog_jobs.section_tag_sentiment(spark, tables).collect()
    assert sum(r.n_sections for r in kinds) == sections.count()
    names = {r.kind for r in kinds}
    assert "chorus" in names and "verse" in names


def test_release_vs_chart_counts(spark, tables):
    from songmood.streaming.releases import score_stream

    rows = chart_jobs.release_vs_chart_sentiment(spark, tables).collect()
    scored = score_stream(spark, tables).filter(F.col("sentiment_compound").isNotNull()).count()
    assert sum(r.n_releases for r in rows) == scored
    report = chart_jobs.yearly_sentiment_report(spark, tables).agg(F.sum("n_songs")).first()[0]
    assert sum(r.n_chart_songs for r in rows) == report
    assert len(rows) == len({r.artist_key for r in rows})


def test_refresh_keeps_songs_of_earlier_refreshes(spark, tables):
    first = corpus_jobs.refresh_current(spark, tables)
    gone = first.limit(1).selectExpr("year", "'left the playlists' AS title", "artist", "lyrics", "sentiment_neg", "sentiment_neu",
                                     "sentiment_pos", "sentiment_compound", "source")
    again = corpus_jobs.refresh_current(spark, tables, history=first.unionByName(gone))
    key = ["year", "title", "artist"]
    assert sorted(map(str, again.select(*key).collect())) == sorted(map(str, first.select(*key).union(gone.select(*key)).collect()))
    assert again.filter("source = 'playlist'").count() == 0


def test_outputs_lie_where_the_next_session_looks(spark):
    from songmood.session import output_dir

    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert output_dir(spark, "reports").startswith(shared.rstrip("/") + "/songmood-")
