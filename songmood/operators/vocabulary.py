"""Word statistics of charted lyrics: frequencies, coverage, rule usage, length.

The tokens of a lyrics page are split once, however many chart rows use the
page. Its chart years and the number of rows in each travel with the tokens as
a short list, which is opened only for the tokens that a report counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songmood.functions.numeric import MICRO, to_micro
from songmood.operators.common import broadcast_if_small
from songmood.operators.tokens import lower_token_array, token_array
from songmood.functions.text import words

MODIFIER_KINDS = ["booster", "dampener", "negator"]


def rows_per_page_year(chart_songs: DataFrame, key: list[str]) -> DataFrame:
    """(key..., year, n_rows): chart rows of each page per year."""
    return chart_songs.groupBy(*key, "year").agg(F.count("*").alias("n_rows"))


def charted_pages(chart_songs: DataFrame, pages: DataFrame, key: list[str]) -> DataFrame:
    """The ``pages`` that charted, with ``years``: a list of their years and the rows in each."""
    years = rows_per_page_year(chart_songs, key).groupBy(*key).agg(F.collect_list(F.struct("year", "n_rows")).alias("years"))
    return pages.join(years, key)


def charted_tokens(chart_songs: DataFrame, pages: DataFrame, key: list[str]) -> DataFrame:
    """(years, token, again): each lower-cased token of the pages that charted;
    ``again`` tells that the page has it in another row too.

    Sorting a page's tokens brings equal ones together, so no table of all
    pages and their words is ever held."""
    tokens = charted_pages(chart_songs, pages, key).select("years", F.sort_array(lower_token_array(F.col("lyrics"))).alias("token"))
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), F.col("token")), 1, F.size("token"))
    return (tokens.select("years", "token", before.alias("before"))
            .select("years", F.inline_outer(F.arrays_zip("token", "before"))).filter(F.col("token").isNotNull())
            .select("years", "token", F.col("token").eqNullSafe(F.col("before")).alias("again")))


def count_by_year(tokens: DataFrame, *group: str) -> DataFrame:
    """(year, group..., occurrences, songs) over the chart rows of ``tokens``.
    Choose the tokens first: what a task holds grows with the number of groups."""
    return (tokens.select(*group, "again", F.inline("years")).groupBy("year", *group)
            .agg(F.sum("n_rows").alias("occurrences"), F.sum(F.when(~F.col("again"), F.col("n_rows"))).alias("songs")))


def year_token_counts(chart_songs: DataFrame, pages: DataFrame, key: list[str], terms: DataFrame | None = None) -> DataFrame:
    """(year, token, occurrences, songs) over the year's chart rows, for the
    tokens in ``terms`` or for all."""
    tokens = charted_tokens(chart_songs, pages, key)
    return count_by_year(tokens if terms is None else tokens.join(terms, "token", "left_semi"), "token")


def year_token_totals(chart_songs: DataFrame, pages: DataFrame, key: list[str]) -> DataFrame:
    """(year, tokens): all tokens of the year's chart rows; every year with a song appears."""
    per_page = pages.select(*key, F.size(token_array(F.col("lyrics"))).alias("n_tokens"))
    return (rows_per_page_year(chart_songs, key).join(per_page, key)
            .groupBy("year").agg(F.sum(F.col("n_tokens") * F.col("n_rows")).alias("tokens")))


def word_frequency_by_year(chart_songs, pages, key, lexicon) -> DataFrame:
    lex = broadcast_if_small(lexicon.select(F.col("token")))
    freq = year_token_counts(chart_songs, pages, key, lex)
    totals = year_token_totals(chart_songs, pages, key)
    return (freq.join(totals, "year")
            .select("year", F.col("token").alias("word"), "occurrences", "songs",
                    (F.lit(1000.0) * F.col("occurrences") / F.col("tokens")).alias("per_thousand")))


def top_words_by_year(word_freq: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lexicon words per year (ties: code-point order).

    ``row_number() <= k`` lets Spark keep only k rows per year in each task
    before the shuffle (a partial window group limit)."""
    w = Window.partitionBy("year").orderBy(F.col("occurrences").desc(), F.col("word"))
    top = word_freq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    lex = broadcast_if_small(lexicon.select(F.col("token").alias("word"), "valence"))
    return top.join(lex, "word", "left").select(
        "year", F.col("rank").cast("int").alias("rank"), "word", "occurrences", "valence")


def decade_top_words(chart_songs, pages, key, lexicon, k: int = 10) -> DataFrame:
    """(decade, rank, word, occurrences, share): the ``k`` most frequent lexicon
    words of each decade (ties: code-point order) and their share of all its tokens."""
    dated = (chart_songs.filter(F.col("year").rlike(r"^[0-9]{4}$"))
             .withColumn("year", F.concat(F.substring("year", 1, 3), F.lit("0s"))))
    words = year_token_counts(dated, pages, key, broadcast_if_small(lexicon.select("token")))
    w = Window.partitionBy("year").orderBy(F.col("occurrences").desc(), F.col("token"))
    top = words.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(year_token_totals(dated, pages, key), "year").select(
        F.col("year").alias("decade"), F.col("rank").cast("int").alias("rank"), F.col("token").alias("word"), "occurrences",
        (F.col("occurrences") / F.col("tokens")).alias("share"))


def lexicon_coverage_by_year(chart_songs, pages, key, lexicon) -> DataFrame:
    lex = broadcast_if_small(lexicon.select("token"))
    known = count_by_year(charted_tokens(chart_songs, pages, key).join(lex, "token", "left_semi")).select(
        "year", F.col("occurrences").alias("in_lexicon"))
    totals = year_token_totals(chart_songs, pages, key)
    out = totals.join(known, "year", "left").select(
        "year", "tokens", F.coalesce("in_lexicon", F.lit(0)).cast("long").alias("in_lexicon"))
    return out.withColumn("coverage", F.when(F.col("tokens") > 0, F.col("in_lexicon") / F.col("tokens")))


def modifier_usage_by_year(chart_songs, pages, key, rule_terms: DataFrame) -> DataFrame:
    """Occurrences of single-word boosters, dampeners and negators (plus any
    token containing n't as a negator) per year and kind; all three kinds
    appear for every year."""
    single = rule_terms.filter(F.col("kind").isin(*MODIFIER_KINDS) & ~F.col("term").contains(" "))
    terms = broadcast_if_small(single.groupBy(F.col("term").alias("token")).agg(F.collect_set("kind").alias("kinds")))
    # A token with n't that is not itself a listed negator still negates.
    negates = F.when(F.col("token").contains("n't"), F.array(F.lit("negator"))).otherwise(F.array().cast("array<string>"))
    kind = F.explode(F.array_union(F.coalesce("kinds", F.array().cast("array<string>")), negates))
    used = count_by_year(charted_tokens(chart_songs, pages, key).join(terms, "token", "left")
                         .select("years", "again", kind.alias("kind")), "kind")
    totals = year_token_totals(chart_songs, pages, key)
    kinds = totals.select("year", "tokens", F.explode(F.array(*[F.lit(k) for k in MODIFIER_KINDS])).alias("kind"))
    return (kinds.join(used, ["year", "kind"], "left")
            .select("year", "kind", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.when(F.col("tokens") > 0,
                           F.lit(1000.0) * F.coalesce("occurrences", F.lit(0)) / F.col("tokens")).alias("per_thousand")))


def lyrics_length_by_year(chart_songs, pages, key) -> DataFrame:
    """Per year: n_songs, mean and max words per song, mean distinct-word share."""
    found = pages.select(*key, words(F.col("lyrics")).alias("w"))
    stats = found.select(*key, F.size("w").alias("n_words"), F.size(F.array_distinct("w")).alias("n_distinct"))
    per_row = chart_songs.select(*key, "year").join(stats, key, "left").select(
        "year", F.coalesce("n_words", F.lit(0)).alias("n_words"), "n_distinct")
    share = F.when(F.col("n_words") > 0, F.col("n_distinct") / F.col("n_words"))
    return per_row.groupBy("year").agg(
        F.count("*").alias("n_songs"),
        F.avg("n_words").alias("avg_words"),
        F.max("n_words").cast("long").alias("max_words"),
        F.avg(share).alias("avg_distinct_share"))


def approx_distinct_words_by_year(chart_songs, pages, key, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct lower-cased
    tokens per year (relative standard deviation ``rsd``).

    The sketch reads each page's tokens and merges by year alone, so no exact
    list of a year's words is ever made."""
    toks = pages.select(*key, lower_token_array(F.col("lyrics")).alias("tokens"))
    counts = rows_per_page_year(chart_songs, key).join(toks, key).select("year", "n_rows", F.explode("tokens").alias("token"))
    return (counts.groupBy("year")
            .agg(F.sum("n_rows").alias("tokens"),
                 F.approx_count_distinct("token", rsd).cast("double").alias("distinct_est"))
            .filter(F.col("tokens") > 0))


def vocabulary_sketches(chart_songs: DataFrame, pages: DataFrame, key: list[str], log_size: int = 14) -> DataFrame:
    """(year, words): a theta sketch of the distinct lower-cased tokens of each
    year's songs. Sketches of 2^14 entries merge and intersect with an error of
    about 1 % of all words involved."""
    toks = pages.select(*key, F.array_distinct(lower_token_array(F.col("lyrics"))).alias("tokens"))
    words = rows_per_page_year(chart_songs, key).join(toks, key).select("year", F.explode("tokens").alias("token"))
    return words.groupBy("year").agg(F.theta_sketch_agg("token", log_size).alias("words"))


def shared_decade_vocabulary(sketches: DataFrame, log_size: int = 14) -> DataFrame:
    """(decade, other_decade, words, other_words, shared): how many distinct words
    any two decades have, and have in common, from the years' sketches alone."""
    four = sketches.filter(F.col("year").rlike(r"^[0-9]{4}$"))
    decades = (four.groupBy(F.concat(F.substring("year", 1, 3), F.lit("0s")).alias("decade"))
               .agg(F.theta_union_agg("words", log_size).alias("sketch")))
    other = decades.select(F.col("decade").alias("other_decade"), F.col("sketch").alias("other"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    # One row per decade on both sides.
    return decades.join(F.broadcast(other), F.col("decade") < F.col("other_decade")).select(
        "decade", "other_decade", count("sketch").alias("words"), count("other").alias("other_words"),
        count(F.theta_intersection("sketch", "other")).alias("shared"))


def approx_top_words(pages: DataFrame, k: int = 20, max_items: int = 100_000) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens, estimated by a mergeable
    frequent-items sketch (bounded memory per task, merged across tasks)."""
    toks = pages.select(F.explode(token_array(F.col("lyrics"))).alias("t")).select(F.lower("t").alias("token"))
    top = toks.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(max_items)})").alias("top"))
    return top.select(F.posexplode("top").alias("p", "e")).select(
        (F.col("p") + 1).cast("int").alias("rank"),
        F.col("e.item").alias("token"), F.col("e.count").cast("long").alias("est_count"))


def lexicon_gap_words(pages: DataFrame, lexicon: DataFrame, rule_terms: DataFrame, reach: int = 3) -> DataFrame:
    """(token, occurrences, pages, context_words, context_valence): each
    lower-cased token that neither the lexicon nor the rules know, and the
    known tokens at most ``reach`` places from it on the same page.

    Known tokens, which are few, report their valence to the tokens around
    them, so a page's tokens never need to be put in order after a shuffle."""
    tokens = pages.select(lower_token_array(F.col("lyrics")).alias("t"))
    nothing = F.lit(0).cast("long")

    def row(token, n, on_page):
        return F.struct(token.alias("token"), F.lit(n).cast("long").alias("n"), F.lit(on_page).cast("long").alias("p"))

    counted = tokens.select(F.explode(F.concat(
        F.transform("t", lambda x: row(x, 1, 0)), F.transform(F.array_distinct("t"), lambda x: row(x, 0, 1)))).alias("r")).select(
        "r.*", nothing.alias("c"), nothing.alias("m"))
    around = F.transform("t", lambda x, i: F.struct(x.alias("token"), F.array(
        *(F.when(i + d >= 0, F.get(F.col("t"), i + d)) for d in range(-reach, reach + 1) if d)).alias("near")))
    known = tokens.select(F.explode(around).alias("a")).select("a.*").join(lexicon.select("token", "valence"), "token")
    context = known.select(F.explode("near").alias("token"), nothing.alias("n"), nothing.alias("p"), F.lit(1).cast("long").alias("c"),
                           to_micro(F.col("valence")).alias("m")).filter(F.col("token").isNotNull())
    sums = counted.unionByName(context).groupBy("token").agg(*(F.sum(x).alias(x) for x in "npcm"))
    terms = broadcast_if_small(lexicon.select("token").union(rule_terms.select("term")).distinct())
    return sums.join(terms, "token", "left_anti").select(
        "token", F.col("n").alias("occurrences"), F.col("p").alias("pages"), F.col("c").alias("context_words"),
        F.when(F.col("c") > 0, F.col("m") / F.col("c") / F.lit(float(MICRO))).alias("context_valence"))


def word_sentiment_contribution_by_year(chart_songs: DataFrame, pages: DataFrame, key: list[str],
                                        lexicon: DataFrame, rules) -> DataFrame:
    """Per chart year and lower-cased token, the summed valence it adds to the
    year's songs after the context rules (repeats, negation, 'but' ...).

    Valences are summed per page once, in
    integer millionths, then weighted by the page's chart rows per year.
    Rows with a zero contribution are left out, so only words of the lexicon
    are followed.
    """
    from songmood.operators.sentiment import known_token_sums

    # The years ride along in the key, so the words needn't be joined to them.
    sums = known_token_sums(charted_pages(chart_songs, pages, key), lexicon, rules, [*key, "years"])
    out = (sums.select(F.lower("token").alias("word"), "m", "n", F.inline("years"))
           .groupBy("year", "word")
           .agg(F.sum(F.col("m") * F.col("n_rows")).alias("m"),
                F.sum(F.col("n") * F.col("n_rows")).alias("occurrences")))
    return out.filter(F.col("m") != 0).select(
        "year", "word", "occurrences", (F.col("m") / F.lit(float(MICRO))).alias("contribution"))
