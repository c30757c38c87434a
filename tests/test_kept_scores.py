"""Kept scores follow the lexicon, and song versions the lyrics pages, page by page."""

from datetime import datetime

from pyspark.sql import functions as F

from songmood.operators.sentiment import SCORE_COLUMNS, RuleVocabulary, score_texts
from songmood.operators.tokens import count_terms
from songmood.plans import kept_scores
from songmood.plans.catalog_jobs import clean_lyrics
from songmood.plans.inputs import Inputs
from songmood.plans.kept_scores import KeptScores
from songmood.sources.tables import SCHEMAS
from songmood.streaming.song_versions import SongVersions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_pages_with_a_changed_word_are_scored_again(spark, tmp_out):
    rules = RuleVocabulary.from_table(spark.createDataFrame([("very", "booster", 0.293)], SCHEMAS["rule_terms"]))
    pages = spark.createDataFrame([(1, "good day"), (2, "Zulo zulo good"), (3, "bad mood"), (4, None), (5, "calm")], "lyric_id long, lyrics string")
    words = lambda *v: spark.createDataFrame(list(v), "token string, valence double")
    kept = KeptScores(spark, tmp_out)
    assert rows(kept.update(pages, words(("good", 2.0), ("bad", -2.5), ("calm", 1.0)), rules)) == []
    revised = words(("good", 2.0), ("bad", -1.0), ("zulo", 3.0))
    report = {r.lyric_id: r for r in kept.update(pages, revised, rules).collect()}
    assert report.keys() == {2, 3, 5} and report[2].changed_words == 1 and report[5].new_compound == 0.0
    assert report[2].old_compound == 0.4588 < report[2].new_compound and report[3].old_compound == -0.5423 < report[3].new_compound
    again = KeptScores(spark, tmp_out)
    assert rows(again.scores.read()) == rows(score_texts(pages, revised, rules).select("lyric_id", *SCORE_COLUMNS))
    assert rows(again.update(pages, revised, rules)) == []


def test_first_scores_need_no_search_for_changed_words(spark, tmp_out, monkeypatch):
    rules = RuleVocabulary.from_table(spark.createDataFrame([("very", "booster", 0.293)], SCHEMAS["rule_terms"]))
    pages = spark.createDataFrame([(1, "good day"), (2, None)], "lyric_id long, lyrics string")
    monkeypatch.setattr(kept_scores, "lower_token_array", None)
    kept = KeptScores(spark, tmp_out)
    assert rows(kept.update(pages, spark.createDataFrame([("good", 2.0)], "token string, valence double"), rules)) == []
    assert [r.lyric_id for r in kept.scores.read().orderBy("lyric_id").collect()] == [1, 2]


def test_late_pages_split_versions(spark, tmp_out):
    """Made-up pages of two songs; each file is a micro-batch, in a new run."""
    spark.createDataFrame([(1, "good", 2.0, 0.1, None), (2, "bad", -2.5, 0.1, None)], SCHEMAS["valence_lexicon"]).write.parquet(f"{tmp_out}/valence_lexicon.parquet")
    spark.createDataFrame([("very", "booster", 0.293)], SCHEMAS["rule_terms"]).write.parquet(f"{tmp_out}/rule_terms.parquet")
    at = lambda day: datetime(2024, 1, day)

    def fetched(*pages):
        found = [(i, title, "Ann", text and f"{title} Lyrics\n{text}", at(day)) for i, title, text, day in pages]
        spark.createDataFrame(found, SCHEMAS["lyrics_catalog"]).coalesce(1).write.mode("append").parquet(f"{tmp_out}/pages")
        versions = SongVersions(Inputs(spark, tmp_out), f"{tmp_out}/pages", f"{tmp_out}/out")
        versions.run()
        return {r.lyric_id: (r.title_key, r.valid_from, r.valid_to, r.pages, r.sentiment_compound) for r in versions.history().collect()}

    first = fetched((1, "Sun", "good", 5), (2, "SUN!", "good", 9), (3, "Rain", "bad", 5), (4, "Rain", None, 6))
    rain = ("rain", at(5), None, 1, -0.5423)
    assert first == {1: ("sun", at(5), None, 2, 0.4588), 3: rain}
    assert fetched((5, "Sun", "bad", 7)) == {1: ("sun", at(5), at(7), 1, 0.4588), 5: ("sun", at(7), at(9), 1, -0.5423), 2: ("sun", at(9), None, 1, 0.4588), 3: rain}
    assert fetched((6, "Sun", "good", 2))[6] == ("sun", at(2), at(7), 2, 0.4588)


def test_terms_count_wherever_they_stand(spark):
    texts = spark.createDataFrame([(1, "Cold zulo, zulo"), (2, "zu lo"), (3, None)], "lyric_id long, lyrics string")
    terms = spark.createDataFrame([("zulo",), ("cold zulo",), ("Cold",)], "term string")
    assert rows(count_terms(texts, terms)) == [(1, 3)]
    assert rows(count_terms(texts, terms.limit(0))) == []
    # Each text is split once, and no function runs for each token by itself.
    plan = count_terms(texts, terms)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "lambda" not in plan


def test_a_word_that_starts_many_phrases(spark):
    made_up = [(f"stay zu{i}lo", "idiom", 1.0) for i in range(50)] + [("stay cold", "idiom", -3.0)]
    rules = RuleVocabulary.from_table(spark.createDataFrame(made_up, SCHEMAS["rule_terms"]))
    assert rules.phrases.select("starts.listed").first().listed.count("\n") == 52
    lexicon = spark.createDataFrame([("good", 2.0), ("stay", 1.0)], "token string, valence double")
    texts = spark.createDataFrame([(1, "we all did stay cold"), (2, "we all did stay colder"), (3, "we all did stay zu7lo")], "lyric_id long, lyrics string")
    assert [c for _, c in rows(score_texts(texts, lexicon, rules).select("lyric_id", "sentiment_compound"))] == [-0.6124, 0.25, 0.25]
