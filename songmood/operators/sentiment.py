"""Rule-based lyric sentiment scoring as a Spark job.

The model follows the lexicon-and-rules method of Hutto and Gilbert, "VADER:
A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014).  The valence lexicon and the rule vocabularies (boosters,
dampeners, negators, idioms) are tables, so users can bring their own.

Plan shape for ``score_texts`` (one shuffle, of the song rows):

    exchange hash(key) -> per-song token arrays with neighbour context
      -> generate (one row per token) -> broadcast hash joins on the lexicon
      -> rule projections -> aggregate by (key, token) -> aggregate by key

Both aggregates and the final join back to the songs reuse the single
hash partitioning on ``key``; token rows never carry the lyrics text.
Valences are summed as integer millionths, so the result does not depend on
partitioning or summation order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.functions.numeric import MICRO, round_half_up, to_micro
from songmood.functions.text import count_char, is_upper
from songmood.operators.common import broadcast_if_small
from songmood.operators.tokens import lower_token_array, split_on_space, strip_edge_marks, token_of_word
from songmood.session import checkpoint_dir

# Rule constants of the method.
CAPS_INCREMENT = 0.733   # an upper-case word among mixed-case text
NEGATION_SCALAR = -0.74  # a preceding negator flips and damps
PHRASE_DAMPENER = -0.293  # a two-word booster or dampener phrase before the word
DISTANCE_DECAY = {1: 1.0, 2: 0.95, 3: 0.9}  # booster effect at distance 1, 2, 3
NORMALIZATION_ALPHA = 15.0
EXCLAMATION_WEIGHT = 0.292
EXCLAMATION_CAP = 4
QUESTION_WEIGHT = 0.18
QUESTION_CAP_VALUE = 0.96
BUT_BEFORE = 0.5
BUT_AFTER = 1.5

# Text that one task scores at most; the task holds a row for each known word of it.
PARTITION_BYTES = 4 << 20

# Case-sensitive words of the hard-wired 'never so/this' and 'at/very least' patterns.
NEVER = "never"
SO_THIS = ("so", "this")
LEAST = "least"
LEAST_EXCEPTIONS = ("at", "very")
KIND, OF = "kind", "of"
BUT = "but"

SCORE_COLUMNS = ["sentiment_neg", "sentiment_neu", "sentiment_pos", "sentiment_compound"]


@dataclass(frozen=True)
class RuleVocabulary:
    """Word lists of the context rules, as tables that scoring joins.

    ``words`` has the single words: ``token``, its ``weight`` if it is a booster
    (positive) or dampener (negative), and ``negator``.  ``phrases`` has the
    longer terms by their first word, ``token``: ``starts`` has the phrases in one
    text, ``listed``, and by phrase the valence ``idiom`` that replaces the
    word's own, and ``modifier`` for a booster or dampener of several words.
    """

    words: DataFrame
    phrases: DataFrame
    _known: dict[DataFrame, DataFrame] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def from_table(cls, rule_terms: DataFrame) -> "RuleVocabulary":
        """Split a (term, kind, weight) table into words and phrases."""
        weight = F.col("weight").cast("double")
        modifier, idiom = F.col("kind").isin("booster", "dampener"), F.col("kind") == "idiom"
        terms = rule_terms.filter(F.col("term").isNotNull() & (modifier | idiom | (F.col("kind") == "negator")))
        single = (terms.filter(~F.col("term").contains(" ") & ~idiom).groupBy(F.col("term").alias("token"))
                  .agg(F.max(F.when(modifier, weight)).alias("weight"), F.max(F.col("kind") == "negator").alias("negator")))
        longer = (terms.filter(F.col("term").contains(" ")).groupBy(F.col("term").alias("phrase"))
                  .agg(F.max(F.when(idiom, weight)).alias("idiom"), F.max(modifier).alias("modifier")))
        first = F.lower(F.substring_index("phrase", " ", 1))
        listed = F.concat(F.lit("\n"), F.array_join(F.collect_list("phrase"), "\n"), F.lit("\n"))
        by_phrase = F.map_from_entries(F.collect_list(F.struct("phrase", F.struct("idiom", "modifier"))))
        return cls(single, longer.groupBy(first.alias("token")).agg(F.struct(listed.alias("listed"), by_phrase.alias("by_phrase")).alias("starts")))

    def known(self, lexicon: DataFrame) -> DataFrame:
        """(token, valence, weight, negator, starts) of all words that the lexicon
        or the rules know, written once for each lexicon."""
        if lexicon not in self._known:
            checkpoint_dir(lexicon.sparkSession)
            both = lexicon.select("token", "valence").join(self.words, "token", "full").join(self.phrases, "token", "full")
            self._known[lexicon] = broadcast_if_small(both.checkpoint())
        return self._known[lexicon]


def further_terms(more: DataFrame, rule_terms: DataFrame) -> DataFrame:
    """The rule terms of ``more`` that ``rule_terms`` lacks."""
    usable = more.filter(F.col("term").isNotNull() & F.col("kind").isin("booster", "dampener", "negator", "idiom"))
    return usable.join(rule_terms.select("term"), "term", "left_anti").select("term", "kind", "weight")


def emphasis(text: Column) -> Column:
    """Punctuation emphasis of a text: exclamation and question marks."""
    ep = F.least(count_char(text, "!"), F.lit(EXCLAMATION_CAP)) * F.lit(EXCLAMATION_WEIGHT)
    qm = count_char(text, "?")
    qa = (F.when(qm > 3, F.lit(QUESTION_CAP_VALUE))
          .when(qm > 1, qm * F.lit(QUESTION_WEIGHT))
          .otherwise(F.lit(0.0)))
    return ep + qa


def _away(v: Column, amount: Column | float) -> Column:
    """``v`` moved ``amount`` away from zero (unchanged when v is 0)."""
    amount = amount if isinstance(amount, Column) else F.lit(amount)
    return F.when(v > 0, v + amount).when(v < 0, v - amount).otherwise(v)


def compound_of(s: Column) -> Column:
    return s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA))


def _song_context(df: DataFrame, key: list[str], text: str) -> DataFrame:
    """Per song: tokens, caps differential, first 'but', emphasis; then one
    row per token with its neighbours at distance 1-3 before and 1-2 after.

    The neighbours are read from the song's token arrays by place, which costs
    nothing for the tokens that the lexicon lacks, as these go before theirs are
    asked for.  A song without tokens (or with null text) keeps one row with a
    null token, so that its scores can be produced without joining back to the
    songs.
    """
    toks = F.col("_toks")
    stripped = df.select(
        *key,
        strip_edge_marks(F.col(text)).alias("_s"),
        emphasis(F.col(text)).alias("_e"),
        F.col(text).isNull().alias("_null"),
    )
    per_song = stripped.select(
        *key, "_e", "_null",
        split_on_space(F.col("_s")).alias("_toks"),
        split_on_space(F.lower(F.col("_s"))).alias("_lows"),
    ).select(
        *key, "_e", "_null", "_toks", "_lows", F.size(toks).alias("_n"),
        (F.exists(toks, is_upper) & F.exists(toks, lambda t: ~is_upper(t))).alias("cap_diff"),
        F.coalesce(F.array_position("_lows", BUT).cast("int"), F.lit(0)).alias("but_i"),
    )
    rows = per_song.select("*", F.posexplode_outer("_toks").alias("_k", "tok"))
    near = lambda words, d: F.get(words, F.col("_k") + d)
    return rows.select(
        *key, "_e", "_null", "_n", "cap_diff", "but_i", (F.col("_k") + 1).cast("int").alias("i"), "tok",
        near("_lows", 0).alias("_l0"), *(near("_toks", -d).alias(f"p{d}") for d in (1, 2, 3)), *(near("_toks", d).alias(f"n{d}") for d in (1, 2)),
        *(near("_lows", -d).alias(f"_l{d}") for d in (1, 2, 3)), near("_lows", 1).alias("_ln1"),
    )


def _with_known(tokens: DataFrame, known: DataFrame, known_only: bool) -> DataFrame:
    """What the lexicon and the rules say of each token and its three predecessors.

    ``known_only`` keeps only tokens of the lexicon, and each song's first row
    so that no song is lost: the others score 0 whatever stands around them."""
    out = tokens.join(known.select(F.col("token").alias("_l0"), F.col("valence").alias("val0"), F.col("weight").alias("_b0"),
                                    F.col("starts").alias("_s0")), "_l0", "left")
    if known_only:
        out = out.filter(F.col("val0").isNotNull() | (F.coalesce("i", F.lit(1)) == 1))
    for d in (1, 2, 3):
        out = out.join(known.select(F.col("token").alias(f"_l{d}"), F.col("valence").isNotNull().alias(f"_v{d}"),
                                    F.col("weight").alias(f"_b{d}"), F.col("negator").alias(f"_n{d}"),
                                    F.col("starts").alias(f"_s{d}")), f"_l{d}", "left")
    flags = [F.when(F.col(f"_v{d}"), F.lit(True)).alias(f"in{d}") for d in (1, 2, 3)]
    return out.select(*[c for c in out.columns if not c.startswith("_v")], *flags)


def _rule_valence(t: DataFrame) -> DataFrame:
    """Apply the context rules to each token row, giving ``v`` (rules 2-6).

    One projection computes every fact about the token and its neighbours;
    the order-dependent steps (distance 1, 2, 3, then 'least') follow as
    small projections, because each step reads the running valence's sign.
    """
    tok, cap = F.col("tok"), F.col("cap_diff")
    p = {d: F.col(f"p{d}") for d in (1, 2, 3)}
    low = {d: F.col(f"_l{d}") for d in (1, 2, 3)}
    skip = (
        F.col("val0").isNull()
        | F.col("_b0").isNotNull()
        | ((F.col("_l0") == KIND) & (F.col("_ln1") == OF))
    )
    never2 = (p[2] == NEVER) & p[1].isin(*SO_THIS)
    never3 = ((p[3] == NEVER) & p[2].isin(*SO_THIS)) | p[1].isin(*SO_THIS)
    # Phrases are looked up only for tokens that score and whose neighbours can
    # act.  Those two tests are materialized first, so each gated fact reads a
    # column instead of repeating the test.
    t = t.withColumn("_skip", skip)
    t = t.select(*t.columns, *[(~F.col("_skip") & p[d].isNotNull() & F.col(f"in{d}").isNull()).alias(f"_open{d}")
                               for d in (1, 2, 3)])
    open_ = {d: F.col(f"_open{d}") for d in (1, 2, 3)}
    begun = open_[3] & F.coalesce("_s0", "_s1", "_s2", "_s3").isNotNull()
    facts = [
        *[F.when(open_[d], F.col(f"_b{d}")).alias(f"_w{d}") for d in (1, 2, 3)],
        *[F.when(open_[d] & F.col(f"_b{d}").isNotNull(), cap & is_upper(p[d])).alias(f"_up{d}") for d in (1, 2, 3)],
        *[F.when(open_[d], F.coalesce(f"_n{d}", F.lit(False)) | low[d].contains("n't")).alias(f"_neg{d}") for d in (1, 2, 3)],
        F.when(open_[2] & never2, F.lit(1.5)).alias("_never2"),
        F.when(open_[3] & never3, F.lit(1.25)).alias("_never3"),
        F.when(begun, F.get(F.filter(_phrases_at(IDIOM_PLACES), lambda x: x["idiom"].isNotNull()), F.lit(0))["idiom"]).alias("_idiom"),
        F.when(begun, F.exists(_phrases_at(MODIFIER_PLACES), lambda x: x["modifier"])).alias("_phrase"),
        (open_[1] & (low[1] == LEAST)
         & F.when(p[2].isNotNull(), ~low[2].isin(*LEAST_EXCEPTIONS)).otherwise(F.lit(True))).alias("_least"),
        (~F.col("_skip") & cap & is_upper(tok)).alias("_up0"),
    ]
    keep = [c for c in t.columns if c not in ("p1", "p2", "p3", "n1", "n2", "_l1", "_l2", "_l3", "_ln1", "_l0",
                                               "_b0", "_b1", "_b2", "_b3", "_n1", "_n2", "_n3", "_s0", "_s1", "_s2", "_s3")]
    t = t.select(*keep, *facts)
    keep = [c for c in keep if not c.startswith("_open") and c != "_skip"] + ["_skip", "_open1", "_open2", "_open3"]

    v0 = F.col("val0")
    v0 = F.when(F.col("_up0"), F.when(v0 > 0, v0 + CAPS_INCREMENT).otherwise(v0 - CAPS_INCREMENT)).otherwise(v0)
    t = t.withColumn("v", F.when(F.col("_skip"), F.lit(0.0)).otherwise(v0))
    for d in (1, 2, 3):
        v, w = F.col("v"), F.col(f"_w{d}")
        b = F.when(v < 0, -w).otherwise(w)
        b = F.when(F.col(f"_up{d}"), F.when(v > 0, b + CAPS_INCREMENT).otherwise(b - CAPS_INCREMENT)).otherwise(b)
        boosted = v + F.coalesce(b, F.lit(0.0)) * F.lit(DISTANCE_DECAY[d])
        negated = F.when(F.col(f"_neg{d}"), boosted * NEGATION_SCALAR).otherwise(boosted)
        if d in (2, 3):
            stepped = F.when(F.col(f"_never{d}").isNotNull(), boosted * F.col(f"_never{d}")).otherwise(negated)
        else:
            stepped = negated
        if d == 3:
            replaced = F.coalesce(F.col("_idiom"), stepped)
            stepped = F.when(F.coalesce(F.col("_phrase"), F.lit(False)), replaced + PHRASE_DAMPENER).otherwise(replaced)
        t = t.withColumn("v", F.when(F.col(f"_open{d}"), stepped).otherwise(v))

    # 'least' before the word negates it, unless preceded by 'at' or 'very'.
    least = F.col("_least")
    v = F.col("v")
    return t.select(*keep, F.when(least, v * NEGATION_SCALAR).otherwise(v).alias("v"))


#: Where a phrase may stand around the token, in the order in which the rules
#: take an idiom's value: starting at the token, ending at it, or before it.
IDIOM_PLACES = (("tok", "n1", "n2"), ("tok", "n1"), ("p1", "tok"), ("p2", "p1", "tok"), ("p2", "p1"), ("p3", "p2", "p1"), ("p3", "p2"))
MODIFIER_PLACES = (("p3", "p2"), ("p2", "p1"))


def _phrase_at(place: tuple[str, ...]) -> Column:
    """The rules' entry for the phrase that stands at ``place``, or null.  Few
    words start a phrase, so most tokens end with the first test; of a word that
    starts many, a text search rules out nearly all without a look at each."""
    starts = F.col("_s0" if place[0] == "tok" else f"_s{place[0][1]}")
    phrase = F.concat(*[part for name in place for part in (F.lit(" "), F.col(name))][1:])
    return F.when(starts["listed"].contains(F.concat(F.lit("\n"), phrase, F.lit("\n"))), starts["by_phrase"][phrase])


def _phrases_at(places: tuple[tuple[str, ...], ...]) -> Column:
    """The entries at ``places``, null where no phrase stands.

    Searching them with array functions also ends the Java method that Spark
    generates for the steps before; one method for all steps is over 8,000
    bytes, which the JVM never compiles."""
    return F.array(*map(_phrase_at, places))


def token_valence(
    df: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str | list[str] = "lyric_id",
    text: str = "lyrics",
    repeats: str = "first",
    partition: bool = True,
) -> DataFrame:
    """One row per token of ``text`` with its valence after all context rules.

    Columns: key..., i, token, valence.  ``repeats="first"`` gives every copy
    of a token (compared exactly) the value of its first occurrence;
    ``repeats="own"`` keeps each copy's own value.  The 'but' rule scales
    tokens before the first 'but' by 0.5 and those after it by 1.5.
    """
    keys = [key] if isinstance(key, str) else list(key)
    t = _token_rows(df, lexicon, rules, keys, text, partition, known_only=False)
    if repeats == "first":
        from pyspark.sql import Window

        w = Window.partitionBy(*keys, "tok").orderBy("i")
        t = t.withColumn("v", F.first("v").over(w))
    elif repeats != "own":
        raise ValueError("repeats must be 'first' or 'own'")
    return t.filter(F.col("tok").isNotNull()).select(
        *keys, "i", F.col("tok").alias("token"), (F.col("v") * _but_factor()).alias("valence"))


def known_token_sums(
    df: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str | list[str] = "lyric_id",
    text: str = "lyrics",
    partition: bool = True,
) -> DataFrame:
    """(key..., token, m, n): the number of copies of each token of the lexicon
    in ``text`` and the sum of their valences, as ``token_valence`` gives them,
    in millionths."""
    keys = [key] if isinstance(key, str) else list(key)
    t = _token_rows(df, lexicon, rules, keys, text, partition, known_only=True).filter(F.col("val0").isNotNull())
    i, b = F.col("i"), F.col("but_i")
    per_token = t.groupBy(*keys, F.col("tok").alias("token")).agg(
        F.min_by("v", "i").alias("v"), F.count("*").alias("n"),
        F.count(F.when((b > 0) & (i < b), 1)).alias("before"), F.count(F.when((b > 0) & (i > b), 1)).alias("after"))
    v, plain = F.col("v"), F.col("n") - F.col("before") - F.col("after")
    return per_token.select(*keys, "token", "n", (
        F.col("before") * to_micro(v * BUT_BEFORE) + plain * to_micro(v) + F.col("after") * to_micro(v * BUT_AFTER)).alias("m"))


def _but_factor() -> Column:
    i, b = F.col("i"), F.col("but_i")
    return (F.when(b == 0, F.lit(1.0)).when(i < b, F.lit(BUT_BEFORE))
            .when(i > b, F.lit(BUT_AFTER)).otherwise(F.lit(1.0)))


def text_partitions(df: DataFrame, text: str) -> int:
    """How many partitions to score the texts in: ``spark.sql.shuffle.partitions``,
    or more if they would each get over ``PARTITION_BYTES`` of text."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_BYTES))


def song_partitions(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition songs by ``keys`` into ``n`` partitions, by default
    ``spark.sql.shuffle.partitions``.

    Scoring costs CPU per character, not per shuffled byte, so the count is
    fixed rather than left to adaptive coalescing, which would pack a small
    but expensive input into a few tasks.
    """
    return df.repartition(n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _token_rows(df, lexicon, rules, keys, text, partition, known_only) -> DataFrame:
    base = df.select(*keys, text)
    if partition:
        base = song_partitions(base, keys)
    toks = _song_context(base, keys, text)
    return _rule_valence(_with_known(toks, rules.known(lexicon), known_only))


def _aggregate_scores(t: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    """Scores per key from token rows (key..., tok, i, v, but_i, _e, _null, _n).

    ``_n`` is the song's number of tokens; rows of tokens that score 0 may be
    missing, as the neutral count is what the others leave of it.  The first aggregate groups copies of a token (``group``) and counts them
    per 'but' factor class; the second sums per key.  Both are clustered by
    ``key``, so they add no shuffle after the one on the songs.
    """
    i, b, real = F.col("i"), F.col("but_i"), F.col("tok").isNotNull()
    per_token = t.groupBy(*group).agg(
        F.min_by("v", "i").alias("v"),
        F.count(F.when(real & (b > 0) & (i < b), 1)).alias("c_before"),
        F.count(F.when(real & ((b == 0) | (i == b)), 1)).alias("c_plain"),
        F.count(F.when(real & (b > 0) & (i > b), 1)).alias("c_after"),
        F.max("_e").alias("_e"),
        F.max("_null").alias("_null"),
        F.max("_n").alias("_n"),
    )
    s_m, p_m, n_m, scored = [], [], [], []
    for factor, cnt in ((BUT_BEFORE, "c_before"), (1.0, "c_plain"), (BUT_AFTER, "c_after")):
        vm = F.coalesce(to_micro(F.col("v") * F.lit(factor)), F.lit(0).cast("long"))
        n = F.col(cnt)
        s_m.append(n * vm)
        p_m.append(F.when(vm > 0, n * (vm + MICRO)).otherwise(F.lit(0).cast("long")))
        n_m.append(F.when(vm < 0, n * (F.lit(MICRO) - vm)).otherwise(F.lit(0).cast("long")))
        scored.append(F.when(vm != 0, n).otherwise(F.lit(0).cast("long")))
    sums = per_token.select(
        *keys, "_e", "_null", "_n",
        (s_m[0] + s_m[1] + s_m[2]).alias("s_m"), (p_m[0] + p_m[1] + p_m[2]).alias("p_m"),
        (n_m[0] + n_m[1] + n_m[2]).alias("n_m"), (scored[0] + scored[1] + scored[2]).alias("scored"),
    ).groupBy(*keys).agg(
        F.sum("s_m").alias("s_m"), F.sum("p_m").alias("p_m"),
        F.sum("n_m").alias("n_m"), (F.greatest(F.max("_n"), F.lit(0)) - F.sum("scored")).alias("z"),
        F.max("_e").alias("_e"), F.max("_null").alias("_null"),
    )
    return sums.select(*keys, *_final_scores())


def _final_scores() -> list[Column]:
    """Shares and compound from the micro-unit sums (rules 9-11)."""
    e, is_null = F.col("_e"), F.col("_null")
    s = F.col("s_m") / F.lit(float(MICRO))
    s_e = _away(s, e)
    pos = F.col("p_m") / F.lit(float(MICRO))
    neg = F.col("n_m") / F.lit(float(MICRO))
    zero = F.col("z").cast("double")
    pos_e = F.when(pos > neg, pos + e).otherwise(pos)
    neg_e = F.when(pos < neg, neg + e).otherwise(neg)
    total = pos_e + neg_e + zero
    null = F.lit(None).cast("double")

    def share(x: Column, name: str) -> Column:
        return (F.when(is_null, null).when(total > 0, round_half_up(x / total, 3))
                .otherwise(F.lit(0.0)).alias(name))

    compound = F.when(is_null, null).otherwise(round_half_up(compound_of(s_e), 4))
    return [share(neg_e, "sentiment_neg"), share(zero, "sentiment_neu"),
            share(pos_e, "sentiment_pos"), compound.alias("sentiment_compound")]


def score_texts(
    df: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str | list[str] = "lyric_id",
    text: str = "lyrics",
    repeats: str = "first",
    partition: bool = True,
) -> DataFrame:
    """Scores of each row's ``text``: key..., sentiment_neg/neu/pos/compound.

    ``key`` must identify rows.  Null text gives null scores, text without
    tokens gives zeros.  ``partition=False`` skips the initial shuffle when
    ``df`` is already hash-partitioned by ``key``.
    """
    if repeats not in ("first", "own"):
        raise ValueError("repeats must be 'first' or 'own'")
    keys = [key] if isinstance(key, str) else list(key)
    t = _token_rows(df, lexicon, rules, keys, text, partition, known_only=True)
    group = [*keys, "tok"] if repeats == "first" else [*keys, "i"]
    return _aggregate_scores(t, keys, group)


def with_scores(
    df: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str | list[str] = "lyric_id",
    text: str = "lyrics",
    repeats: str = "first",
) -> DataFrame:
    """``df`` with the four score columns added (``key`` must identify rows).

    The songs are shuffled once by ``key``; the scores come out clustered the
    same way, so the join back to the songs adds no exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    base = song_partitions(df, keys)
    scores = score_texts(base, lexicon, rules, keys, text, repeats, partition=False)
    return base.join(scores.hint("shuffle_hash"), keys, "left")


def score_plain(
    df: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str = "lyric_id",
    text: str = "lyrics",
) -> DataFrame:
    """Scores from lexicon valences alone, without context rules.

    Each token's valence is that of its lower-cased form (0 when absent or a
    booster/dampener word); emphasis and totals as in ``score_texts``.
    """
    base = song_partitions(df.select(key, text), [key])
    known = rules.known(lexicon).select(F.col("token").alias("_l0"), F.col("valence").alias("val0"), F.col("weight").alias("_b0"))
    per_song = base.select(
        key,
        emphasis(F.col(text)).alias("_e"),
        F.col(text).isNull().alias("_null"),
        lower_token_array(F.col(text)).alias("_toks"),
    )
    toks = per_song.select(
        key, "_e", "_null", F.size("_toks").alias("_n"), F.lit(0).alias("but_i"), F.posexplode_outer("_toks").alias("i", "_l0"),
    ).withColumn("tok", F.col("_l0"))
    toks = toks.join(known, "_l0", "left")
    v = F.when(F.col("_b0").isNotNull(), F.lit(0.0)).otherwise(F.coalesce("val0", F.lit(0.0)))
    return _aggregate_scores(toks.withColumn("v", v), [key], [key, "tok"])


def score_words(
    words: DataFrame,
    lexicon: DataFrame,
    rules: RuleVocabulary,
    key: str | list[str] = "lyric_id",
) -> DataFrame:
    """Compound of each word scored on its own: (key, pos, word, compound).

    No context applies.  Narrow: one broadcast hash join, no shuffle.
    """
    known = rules.known(lexicon).select(F.col("token").alias("_l0"), F.col("valence").alias("val0"), F.col("weight").alias("_b0"))
    w = words.withColumn("_tok", token_of_word(F.col("word"))).withColumn("_l0", F.lower("_tok"))
    w = w.join(known, "_l0", "left")
    v = (F.when(F.col("_tok").isNull() | F.col("_b0").isNotNull(), F.lit(0.0))
         .otherwise(F.coalesce(F.col("val0"), F.lit(0.0))))
    s = _away(v, emphasis(F.col("word")))
    return w.select(*([key] if isinstance(key, str) else key), "pos", "word", round_half_up(compound_of(s), 4).alias("compound"))
