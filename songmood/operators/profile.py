"""Word-level sentiment views: song profiles, the heatmap matrix and sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.numeric import scaled_long
from songmood.functions.text import drop_header_line, words
from songmood.operators.sentiment import RuleVocabulary, score_texts, score_words, song_partitions, text_partitions
from songmood.operators.tokens import split_words

# Leading or trailing white space, Unicode separators included.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def sentiment_profile(pages: DataFrame, lexicon: DataFrame, rules: RuleVocabulary,
                      key: str = "lyric_id") -> DataFrame:
    """(key, pos, label, sentiment): pos 0 is the whole song ('song', its
    compound); pos >= 1 are its words as written, each scored alone."""
    base = pages.select(key, "lyrics").repartition(key)
    song = score_texts(base, lexicon, rules, key, "lyrics", partition=False).select(
        key, F.lit(0).alias("pos"), F.lit("song").alias("label"),
        F.col("sentiment_compound").alias("sentiment"))
    per_word = score_words(split_words(base, key, "lyrics"), lexicon, rules, key).select(
        key, "pos", F.col("word").alias("label"), F.col("compound").alias("sentiment"))
    return song.unionByName(per_word)


def sentiment_arc_by_decade(songs: DataFrame, pages: DataFrame, key: list[str], lexicon: DataFrame, rules: RuleVocabulary,
                            parts: int = 10) -> DataFrame:
    """(decade, part, words, avg_compound): the words of charted ``songs`` in
    ``parts`` equal stretches from beginning to end, each word scored alone.

    Pages are summed up once, then weighted by their chart rows."""
    listed = pages.select(*key, words(F.col("lyrics")).alias("w"))
    each = listed.select(*key, F.size("w").alias("n"), F.posexplode("w").alias("pos", "word"))
    part = (F.floor(F.lit(parts) * F.col("pos") / F.col("n")) + 1).cast("int")
    per_page = (score_words(each, lexicon, rules, [*key, "n"]).groupBy(*key, part.alias("part"))
                .agg(F.count("*").alias("n"), F.sum(scaled_long(F.col("compound"), 4)).alias("s")))
    decade = F.concat(F.substring("year", 1, 3), F.lit("0s"))
    rows = songs.filter(F.col("year").rlike(r"^[0-9]{4}$")).groupBy(*key, decade.alias("decade")).agg(F.count("*").alias("rows"))
    return (rows.join(per_page, key).groupBy("decade", "part")
            .agg(F.sum(F.col("rows") * F.col("n")).alias("words"), F.sum(F.col("rows") * F.col("s")).alias("s"))
            .select("decade", "part", "words", (F.col("s") / F.col("words") / F.lit(1e4)).alias("avg_compound")))


def profile_matrix(profile: DataFrame, width: int = 10, key: str = "lyric_id") -> DataFrame:
    """One row per song: p0 (whole song) and p1..p{width} (words by position,
    null past the song's end).  Pivots on position, so repeated words keep
    their own columns."""
    positions = list(range(width + 1))
    wide = (profile.filter(F.col("pos") <= width)
            .groupBy(key).pivot("pos", positions).agg(F.first("sentiment")))
    return wide.select(key, *[F.col(str(p)).cast("double").alias(f"p{p}") for p in positions])


def section_rows(pages: DataFrame, key: str = "lyric_id") -> DataFrame:
    """(key, section_no, tag, text): the tagged sections of each page.

    A page is cut up where it lies, without a row for each of its lines: a
    section runs from its tag line to the next one.
    """
    body = F.replace(drop_header_line(F.col("raw_lyrics")), F.lit("\r"), F.lit(""))
    lines = song_partitions(pages.select(key, body.alias("_body")), [key], text_partitions(pages, "raw_lyrics")).select(key, F.split("_body", "\n").alias("lines"))

    def tag_of(line):
        trimmed = F.regexp_replace(line, EDGE_SPACE, "")
        inner = trimmed.substr(F.lit(2), F.char_length(trimmed) - 2)
        return F.when(trimmed.startswith("[") & trimmed.endswith("]") & (F.char_length(trimmed) >= 2),
                      F.regexp_replace(F.split(inner, ":", 2).getItem(0), EDGE_SPACE, ""))

    # Places count from 1; the lines before the first tag follow place 0.
    tags = F.filter(F.transform("lines", lambda line, i: F.struct((i + 1).alias("at"), tag_of(line).alias("tag"))), lambda t: t["tag"].isNotNull())
    start = F.array(F.struct(F.lit(0).alias("at"), F.lit(None).cast("string").alias("tag")))
    cut = lines.select(key, "lines", F.concat(start, tags).alias("tags"))

    def section(t, k):
        stop = F.coalesce(F.get(F.col("tags"), k + 1)["at"], F.size("lines") + 1)
        return F.struct(t["tag"].alias("tag"), F.array_join(F.slice("lines", t["at"] + 1, stop - t["at"] - 1), " ").alias("text"))

    sections = cut.select(key, F.transform("tags", section).alias("sections"))
    opening = F.get("sections", F.lit(0))["text"].rlike(r"[^\s\p{Z}]")
    rows = sections.select(key, opening.alias("opening"), F.posexplode_outer("sections").alias("sec", "s"))
    return rows.filter((F.col("sec") > 0) | F.col("opening")).select(
        key, (F.col("sec") + F.col("opening").cast("int")).alias("section_no"), "s.tag", "s.text")


def section_sentiment(pages: DataFrame, lexicon: DataFrame, rules: RuleVocabulary,
                      key: str = "lyric_id") -> DataFrame:
    """(key, section_no, tag, n_words, compound) per section of each page."""
    secs = section_rows(pages, key).withColumn("n_words", F.size(words(F.col("text"))).cast("int"))
    # The tag and length ride along in the key, so the scores needn't be joined back.
    scores = score_texts(secs, lexicon, rules, [key, "section_no", "tag", "n_words"], "text", partition=False)
    return scores.select(key, "section_no", "tag", "n_words", F.col("sentiment_compound").alias("compound"))


def section_kind(tag):
    """A section tag reduced to its kind: lower case, trailing numbers and
    names dropped ('Verse 2' and 'verse 1' give 'verse'); null stays null."""
    return F.trim(F.regexp_replace(F.lower(tag), r"[\s\p{Z}]*[0-9]+.*$", ""))


def section_sentiment_by_tag_and_year(songs: DataFrame, sections: DataFrame, kinds: tuple[str, ...] = ("chorus", "verse", "bridge")) -> DataFrame:
    """(year, kind, n_songs, n_sections, avg_compound) of charted songs (year,
    lyric_id): a tag's kind is its lower-case form without numbers at its end."""
    kind = F.regexp_replace(F.lower("tag"), r"[0-9\s\p{Z}]+$", "")
    per_page = (sections.withColumn("kind", kind).filter(F.col("kind").isin(*kinds)).groupBy("lyric_id", "kind")
                .agg(F.count("*").alias("n"), F.sum(scaled_long(F.col("compound"), 4)).alias("s")))
    rows = songs.groupBy("year", "lyric_id").agg(F.count("*").alias("rows"))
    return (rows.join(per_page, "lyric_id").groupBy("year", "kind")
            .agg(F.sum("rows").alias("n_songs"), F.sum(F.col("rows") * F.col("n")).alias("n_sections"), F.sum(F.col("rows") * F.col("s")).alias("s"))
            .select("year", "kind", "n_songs", "n_sections", (F.col("s") / F.col("n_sections") / F.lit(1e4)).alias("avg_compound")))


def section_tag_sentiment(sections: DataFrame) -> DataFrame:
    """(kind, n_sections, n_pages, avg_compound, avg_words) per section kind;
    untagged opening sections form the null kind."""
    from songmood.operators.trends import mean_of

    kinds = sections.withColumn("kind", section_kind(F.col("tag")))
    return kinds.groupBy("kind").agg(
        F.count("*").alias("n_sections"),
        F.countDistinct("lyric_id").alias("n_pages"),
        mean_of("compound", 4).alias("avg_compound"),
        F.avg("n_words").alias("avg_words"),
    )
