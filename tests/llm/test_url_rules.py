"""Address rules: tokens that always occur together count as one."""

from songmood.llm.url_rules import UrlRule, judge_urls, joined_tokens, learn_rules, with_items


def test_constant_tokens_make_no_further_rules(spark):
    names = [f"n{k:02}" for k in range(30)]
    rows = spark.createDataFrame([(sorted(["host:a", *names]), "block")] * 40 + [(["host:b"], "allow")] * 60, "tokens array<string>, verdict string")
    joined = joined_tokens(rows)
    assert joined.count() == 30 and {r.item for r in joined.collect()} == {"host:a"}
    rules = learn_rules(with_items(rows, joined)).collect()
    assert sorted((r.tokens, r.verdict, r.confidence) for r in rules) == [(["host:a"], "block", 1.0), (["host:b"], "allow", 1.0)]


def test_one_of_several_joined_tokens_is_enough(spark):
    """Made-up addresses; ports are not part of a host's name."""
    taught = [("http://bad.org/pills/cheap?ref=1&buy=2", "block")] * 30 + [("http://good.org:8080/news", "allow")] * 30
    labelled = spark.createDataFrame(taught, "url string, verdict string")
    urls = ["http://x.net/cheap", "http://x.net/?buy=9", "http://bad.org:81/", "http://x.net/news", "http://x.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, labelled, [UrlRule("block", "c.org", "/")]).orderBy("page_id").collect()] == ["block", "block", "block", "allow", "allow"]
