"""Each corpus operator against a plain computation over small, odd rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songmood.llm import (
    decontamination, language_model, licenses, main_text, near_duplicates, packing, passages, repetition, sharding, url_rules,
)
from songmood.llm.license_rules import Rule, signature_rules
from songmood.llm.words import mix, window_hashes, word_hashes, words_of

WORDS = [f"w{k}" for k in range(60)] + ["été", "The,", "naïve"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, blanks, a null and a long one."""
    rng = random.Random(7)
    shared, long = prose(rng, 70), prose(rng, 3000)
    near = long.split()
    near[1500] = "changed"
    rows = [None, "", " \t\n", "one", "two words", shared, prose(rng, 30) + "\n" + shared + "  " + prose(rng, 9), long, long,
            " ".join(near), "same same " * 60, "line of seven words that comes back\n" * 6, shared.upper()]
    return dict(enumerate(rows + [prose(rng, rng.randint(1, 200)) for _ in range(40)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, and a repeated row."""
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_words int, shard string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def split(text):
    return (text or "").encode().split()


def covered(n, spans):
    marks = [False] * n
    for a, b in spans:
        marks[a:b] = [True] * (b - a)
    return sum(marks)


def test_repeats_match_all_pairs_of_suffixes(docs, texts, nothing):
    got = {r.doc_id: r for r in repetition.quality_report(docs).collect()}
    for i, text in texts.items():
        w = split(text)
        if len(w) > 500:
            continue
        longest = [max((next((k for k in range(len(w)) if max(a, b) + k >= len(w) or w[a + k] != w[b + k]), 0) for b in range(len(w)) if b != a), default=0)
                   for a in range(len(w))]
        assert got[i].longest_repeat == max([x for x in longest if x >= 8], default=0)
        assert got[i].n_repeat_words == covered(len(w), [(a, a + x) for a, x in enumerate(longest) if x >= 8])
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (got[i].n_words, got[i].n_dup_lines) == (len(w), len(lines) - len(set(lines)))
    assert not got[10].kept and not got[3].kept and got[7].kept
    assert repetition.quality_report(nothing).count() == 0


def test_fingerprint_groups_match_all_pairs(docs, texts, nothing):
    def fingerprint(text):
        w = split((text or "").encode().lower().decode())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(len(w) - 3, min(len(w), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert got[9][1] == 7 and got[2][1] == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("centres, flips", [(400, 0), (3, 6), (1, 3)])
def test_tree_links_connect_what_close_pairs_connect(centres, flips):
    rng = random.Random(centres)
    middle = [rng.getrandbits(64) for _ in range(centres)]
    points = set()
    while len(points) < 300:
        point = rng.choice(middle) if flips else rng.getrandbits(64)
        for _ in range(rng.randint(0, flips)):
            point ^= 1 << rng.randrange(64)
        points.add(point)
    points = np.array(sorted(points), np.uint64)

    def groups(links):
        label = list(range(len(points)))
        for a, b in links:
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
        return label

    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None]) <= 4, 1))
    links = near_duplicates.link_close(points, 4, leaf=16)
    assert len(links) < len(points) and groups(links) == groups(close.tolist())


@pytest.mark.parametrize("window", [5, 50])
def test_passages_of_earlier_documents_go(docs, texts, nothing, window):
    first = {}
    for i, t in texts.items():
        for k in range(len(split(t)) - window + 1):
            first.setdefault(tuple(split(t)[k:k + window]), i)
    got = {r.doc_id: r for r in passages.without_repeated_passages(docs, window).collect()}
    for i, t in texts.items():
        w = split(t)
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].start) == (len(w), len(gone), "x")
        assert got[i].text == (kept if gone else t)
    assert passages.without_repeated_passages(nothing).count() == 0


def test_passages_are_found_in_groups_of_any_size(docs):
    def removed(group_bytes):
        places = F.explode(F.sequence("start", F.col("stop") - 1)).alias("place")
        return {tuple(r) for r in passages.repeated_spans(docs, 5, group_bytes).select("doc", "text_key", places).distinct().collect()}

    assert removed(1000) == removed(1 << 20) != set()


def test_every_copy_of_a_passage_goes_if_the_earlier_document_is_elsewhere(spark):
    rng = random.Random(8)
    passage, own = prose(rng, 60), [prose(rng, 70) for _ in range(3)]
    rows = [(1, passage), (2, " ".join([own[0], passage, own[1], passage, own[2]]))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: " ".join(own)}


def test_a_line_that_many_documents_have_costs_no_other_text_and_no_single_task(spark):
    rng = np.random.default_rng(4)
    candidates = [str(x) for x in rng.integers(0, 10**6, 300_000)]
    (w,) = words_of(pa.array([" ".join(candidates)]))
    least = int(np.argmin(mix(window_hashes(word_hashes(w), 8))))
    line = " ".join(candidates[least:least + 8])
    side = lambda seed: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(42)), lambda k: F.xxhash64("doc_id", k, F.lit(seed)).cast("string")), " ")
    docs = spark.range(12_000, numPartitions=8).select(F.col("id").alias("doc_id"))
    docs = docs.select("doc_id", F.concat_ws(" ", side(1), F.lit(line), side(2)).alias("text")).cache()
    assert passages.without_repeated_passages(docs).agg(F.sum("n_removed")).first()[0] == 0
    common = passages._common_anchors(docs.withColumns({"doc": F.col("doc_id"), "text_key": F.xxhash64("text")}), 50, 8, 300_000)
    assert len(common) == 1
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text_key": [1], "text": [docs.first().text]})
    assert len({s for b in passages._send_windows(50, 8, 8, common)([batch]) for s in b["shard"].to_pylist()}) > 4


def test_bigram_model_matches_plain_counts_and_sums_to_one(spark, docs, texts, nothing):
    tokens = {i: split((t or "").encode().lower().decode()) + [None] for i, t in texts.items()}
    held_out = {i: i % 5 == 3 for i in tokens}
    words, pairs = Counter(), Counter()
    for i, t in tokens.items():
        if not held_out[i]:
            words.update(t)
            pairs.update(zip([0] + t[:-1], t))
    before = Counter(w for _, w in pairs)
    times = lambda counts: [sum(x == k for x in counts.values()) for k in (1, 2, 3, 4)]
    of_pairs, of_words = (language_model.discounts(times(x)) for x in (pairs, before))
    new = sum(of_words[min(k, 3)] for k in before.values()) / len(pairs)

    def lower(word):
        return max(before[word] - of_words[min(before[word], 3)], 0) / len(pairs) + new / (len(words) + 1)

    def chance(context, word):
        follow = {w: k for (v, w), k in pairs.items() if v == context}
        if not follow:
            return lower(word)
        rest = sum(of_pairs[min(k, 3)] for k in follow.values())
        n = follow.get(word, 0)
        return (n - of_pairs[min(n, 3)] + rest * lower(word)) / sum(follow.values())

    assert sum(chance(b"w1", w) for w in [*words, "unseen"]) == pytest.approx(1)
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 3).collect()}
    for i, t in tokens.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held_out[i], len(t), sum(words[w] > 0 for w in t), sum(words.values()))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in t))
        if len(t) < 300:
            assert got[i].score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([0] + t[:-1], t)))
    assert language_model.score_documents(nothing, F.lit(False)).count() == 0
    assert language_model.score_documents(docs, F.lit(True)).count() == len(texts)


def test_packing_keeps_every_token_in_place(docs, texts, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, room = set(), 128
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
        expected |= {(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    rows = packing.pack_documents(docs, length=room, group_pieces=90).collect()
    assert {r[:5] for r in rows} == expected and len(rows) == len(expected)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= room
    assert packing.pack_documents(nothing).count() == 0


def test_added_tokens_are_single_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    end = "<|endoftext|>"
    texts = [end, f"one {end} two", f"{end}{end}x  {end}\n{end} y", f"a{end}b <|endoftext| > é{end[:-1]}", f"tail {end}"]
    vocabulary = packing.vocabulary_of(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    ((ids, bounds),) = packing.token_ids(pa.array(texts), vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_exchanges_pack_better_than_best_fit():
    """Pieces of a quarter to two fifths of a bin leave gaps that exchanges close."""
    rng = random.Random(4)
    sizes = [rng.randint(25, 40) for _ in range(3000)]
    first = packing.best_fit(sizes, 100)
    packed = packing.empty_bins([list(b) for b in first], sizes, 100)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes))) and max(sum(sizes[i] for i in b) for b in packed) <= 100
    assert len(first) - len(packed) > 0.2 * (len(first) - sum(sizes) / 100)


def test_exchanges_empty_bins_that_best_fit_leaves():
    sizes = [7, 3, 5, 8, 1]
    packed = packing.empty_bins([[0, 1], [2], [3, 4]], sizes, 12)
    assert sorted(sum(sizes[i] for i in b) for b in packed) == [12, 12] and sorted(i for b in packed for i in b) == list(range(5))


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, nothing):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 2, rng.getrandbits(60)]), i, rng.randint(16, 400)) for i in range(4000)]
    records = spark.createDataFrame(rows, "key long, tie long, size long")
    got = sharding.shard_by_size(records, 7).collect()
    assert sorted((r.key, r.tie, r.size) for r in got) == sorted(rows)
    size, slots = Counter(), {}
    for r in got:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(size) == set(range(7)) and max(size.values()) - min(size.values()) <= 800
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_size(records.filter("false"), 7).count() == 0


def test_equal_keys_share_a_shard_unless_they_are_many(spark):
    rng = random.Random(6)
    keys = [rng.getrandbits(60) for _ in range(900)]
    rows = [(k, 10 * n + i, 100) for n, k in enumerate(keys) for i in range(rng.randint(1, 9))] + [(5, -i, 100) for i in range(4000)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "key long, tie long, size long").repartition(4), 4).collect()
    shards, size = {}, Counter()
    for r in got:
        shards.setdefault(r.key, set()).add(r.shard)
        size[r.shard] += r.size
    assert len(got) == len(rows) and len(shards.pop(5)) > 1 and all(len(s) == 1 for s in shards.values())
    assert max(size.values()) - min(size.values()) <= 2 * 900


PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header>top</header><nav><ul><li>menu</ul></nav>
<div id="cookie-notice">We use</div><main><article class="post has-sidebar"><h1>Fish &amp; chips</h1><!-- <p>no -->
<p>One <b>two<br>three</b> &lt;x&gt;<p>open <a title="a>b">link</a>ed<div class="advert">buy</div>loose
<script>var a = "</p>"</script></article><section class="comments"><p>I agree</p></section></main><footer>(c)</footer>"""


def test_main_text_is_the_article(spark):
    rows = [(1, "http://a.org/x", PAGE), (2, None, "just text"), (3, "http://a.org/y", None), (4, "http://a.org/z", "<p>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Fish & chips\n\nOne two three <x>\n\nopen linked\n\nloose", 2: "just text", 3: "", 4: ""}


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-comments", "with-banner", "sidebar-layout"])
def test_wrappers_do_not_hide_the_article(name):
    page = f"<body><p>Hi</p><div class='{name}'><article><p>The story</p><div class='advert'>buy</div></article><div class='menu'>x</div></div>"
    assert [b.text for b in main_text.main_blocks(page)] == ["The story"]
    teaser = "<main><p>Body</p></main><div class='related'><article>Read this longer teaser</article></div>"
    assert [b.text for b in main_text.main_blocks(teaser)] == ["Body"]


def test_blocks_that_a_site_repeats_go_but_copied_pages_keep_theirs(spark):
    rng = random.Random(3)
    page = "<body><div class='box'>Call us today</div><div class='story'>{}</div></body>"
    rows = [(i, f"http://{host}/{i}", page.format(prose(rng, 9) if host == "a.org" else "one story")) for host in ("a.org", "b.org") for i in range(20)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        assert ("Call us" in r.text) == ("b.org" in r.url) and len(r.text) > 8


def test_license_phrases_and_signatures(spark, nothing):
    rows = [(1, "Released under the MIT\nLicense. Not the Mit-license!"), (2, None), (3, "summit license, mit licenses"),
            (4, "GNU Lesser General Public License, v2.1 and GPL"), (5, "SPDX-License-Identifier: BSD-3-Clause"),
            (6, "Copyright 2020 Ann. All rights reserved. Apache License 2.0")]
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (9, 2, 3, 7, "mit", "mit")
    assert got[2] == (0, 0, None, None, "", "") and got[3][1:] == (0, None, None, "", "")
    assert got[4][:5] == (9, 1, 2, 2, "gpl") and got[4][5] == "gpl,lgpl-2.1"
    assert got[5][5] == "bsd-3-clause"
    assert got[6][4:] == ("apache", "apache,apache-2.0,proprietary")
    assert licenses.scan_licenses(nothing).count() == 0


def test_license_rules_find_their_own_names():
    assert len(signature_rules()) > 200 and len({r.regex for r in signature_rules()}) == len(signature_rules())


def shortest_matches(pattern):
    """The texts that a pattern matches without anything optional, one for each choice of alternatives."""
    found = [""]
    for op, arg in pattern:
        match str(op):
            case "LITERAL":
                more = [chr(arg)]
            case "IN":
                kind, value = arg[0]
                more = [chr(value) if str(kind) == "LITERAL" else {"CATEGORY_DIGIT": "1", "CATEGORY_SPACE": "\n"}.get(str(value), "x")]
            case "BRANCH":
                more = [x for part in arg[1] for x in shortest_matches(part)]
            case "MAX_REPEAT":
                more = [x * arg[0] for x in shortest_matches(arg[2])] if arg[0] else [""]
            case "SUBPATTERN":
                more = shortest_matches(arg[3])
            case "ANY":
                more = ["x"]
            case _:
                more = [""]
        found = [a + b for a in found for b in more]
    return found


def test_every_license_rule_finds_its_own_text_standing_alone(spark):
    plain = {rule: rule.regex.replace(r"(?<![\p{L}\p{N}])", "").replace(r"(?![\p{L}\p{N}])", "") for rule in signature_rules()}
    samples = [(rule.label, text) for rule, regex in plain.items() for text in shortest_matches(re._parser.parse(regex))]
    samples += [("gpl-3.0", "Released under the GPL v3"), ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0"),
                ("bsd-3-clause", "3-clause BSD"), ("proprietary", "(c) 2020 Ann. All rights reserved")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(samples)], "doc_id long, text string")
    missed = [samples[r.doc_id] for r in licenses.scan_licenses(docs).filter("labels = '' or score = 0").collect()]
    assert missed == []


def test_own_license_rules_are_tried_on_every_text_with_their_keyword(spark):
    docs = spark.createDataFrame([(1, "Use it as you like"), (2, "nothing")], "doc_id long, text string")
    found = licenses.scan_licenses(docs, [Rule("any-use", 1, 0.5, "as you like", "(?i)use it as you like")])
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "any-use", 2: ""}


def test_edited_benchmark_passages_are_found(spark, docs, nothing):
    rng = random.Random(11)
    items = {k: [f"t{rng.randrange(500)}" for _ in range(20)] for k in range(5)}
    edited = items[1][:]
    edited[4] = edited[13] = "other"
    rows = [(1, "before it " + " ".join(items[0]) + " after"), (2, " ".join(edited).upper()), (3, " ".join(items[2][8:])),
            (4, " ".join(reversed(items[3]))), (5, None), (None, " ".join(items[4])), (6, " ".join(items[4][:6]) + " and on")]
    tests = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(9, None), (10, "short one")], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), tests)
    assert {tuple(r) for r in found.collect()} == {(1, 0, 2, 20, 20), (2, 1, 0, 20, 18), (3, 2, -8, 20, 12)}
    assert decontamination.find_passages(nothing, tests).count() == 0


def test_quotes_from_long_passages_and_copies_with_inserted_words_are_found(spark):
    item = [f"t{k}" for k in range(59)]
    rows = [(1, " ".join(["he", "said", *item[20:45], "and", "left"])), (2, " ".join([*item[:20], "so", *item[20:40], "then", *item[40:]])),
            (3, " ".join([*item[:9], "and", "nothing", "more", "of", "it", "came"]))]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.n_agreeing) for r in found.collect()} == {(1, 25), (2, 20)}


def test_short_passages_are_found_wherever_they_begin(spark):
    item = " ".join(f"t{k}" for k in range(8))
    rows = [(k, "before " * k + item) for k in range(4)]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.start) for r in found.collect()} == {(k, k) for k in range(4)}


def test_urls_are_judged_by_the_longest_rule_then_by_learnt_ones(spark):
    rules = [url_rules.UrlRule("block", "net", "/"), url_rules.UrlRule("allow", "a.net", "/en/")]
    labelled = spark.createDataFrame([(f"http://s{i}.org/{'pills' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(200)],
                                     "url string, verdict string")
    urls = ["https://X.A.net/en/1?q", "http://a.net/de", "http://ba.net/en/", "http://net?x", "http://b.org/pills/x", "http://b.org/news", None, "no scheme/pills/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_rules.judge_urls(pages, labelled, rules).orderBy("page_id").collect()]
    assert got == [("x.a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "/de", "net/", "block"), ("ba.net", "/en/", "net/", "block"),
                   ("net", "", None, "allow"), ("b.org", "/pills/x", None, "block"), ("b.org", "/news", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow")]
    assert url_rules.judge_urls(pages.filter("false"), labelled.filter("false"), rules).count() == 0
