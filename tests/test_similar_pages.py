"""The search for similar titles and artists against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from songmood.operators.similarity import similar_names, similar_pages


def likeness(a, b):
    a, b = ({x[i:i + 3] for i in range(max(len(x) - 2, 1))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_search_equals_all_pairs_and_keeps_its_tasks(spark):
    """Made-up names of few syllables, so that many are alike."""
    rng = random.Random(5)
    name = lambda: "".join(rng.choice(["lo", "zu", "mira", "tan", " the ", "a"]) for _ in range(rng.randint(1, 5)))
    songs = [(name(), name()) for _ in range(60)]
    pages = [(i, name(), name(), rng.choice(["text", "text", None])) for i in range(300)]
    chart = spark.createDataFrame(songs, "title_key string, artist_key string")
    catalog = spark.createDataFrame(pages, "lyric_id long, title_key string, artist_key string, raw_lyrics string").dropDuplicates(["title_key", "artist_key"]).cache()
    known = [tuple(r) for r in catalog.collect()]
    want = {}
    for t, a in set(songs) - {p[1:3] for p in known}:
        best = max(((min(likeness(t, p[1]), likeness(a, p[2])), -p[0]) for p in known if p[3] and likeness(t, p[1]) >= 0.6 and likeness(a, p[2]) >= 0.6), default=(None, None))
        want[t, a] = (songs.count((t, a)), best[1] and -best[1], best[0])
    got = {(r.title_key, r.artist_key): (r.chart_rows, r.lyric_id, r.similarity) for r in similar_pages(chart, catalog).collect()}
    assert got == want and any(x[1] for x in want.values())
    # Few bytes are shuffled, but comparing them must not fall to one task.
    plan = similar_names(chart, catalog.filter(F.col("raw_lyrics").isNotNull()), "artist_key")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
