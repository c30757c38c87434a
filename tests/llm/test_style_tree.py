"""The style tree against a plain computation over well-formed pages."""

import math
import random
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest

from songmood.llm.main_text import extract_main_text

SITE = """<body><div class="x1"><ul><li>Home</li><li>News</li><li class="k{n}">Contact</li></ul></div>
<div class="x2"><p>{story}</p><p>{more}</p><div class="x3">{mood}</div></div>
<div class="x4"><p>Main Street 5</p><div>All rights reserved</div><span>since 1999</span></div></body>"""


def prose(rng, n):
    return " ".join(f"w{rng.randint(0, 999)}" for _ in range(n))


@pytest.fixture(scope="module")
def pages():
    """Made-up sites without telling class names: one of many articles, one of copies, one with few pages."""
    rng = random.Random(3)
    rows = []
    for host, n in (("many.org", 60), ("copies.org", 40), ("few.org", 5)):
        story = prose(rng, 30), prose(rng, 20)
        for k in range(n):
            own = story if host == "copies.org" else (prose(rng, 30), prose(rng, 20))
            html = SITE.format(n=0 if host == "copies.org" else k, story=own[0], more=own[1], mood=rng.choice(["calm", "calm", "glad"]) if host == "many.org" else "calm")
            rows.append((len(rows), f"http://{host}/{k}", html))
    return rows


def leaves(root):
    """(path, text) of each element with text of its own, in page order."""
    def walk(element, path):
        path = path if element.tag == "span" else (*path, (element.tag, element.get("class")))
        if (element.text or "").strip():
            yield path, element.text.strip()
        for child in element:
            yield from walk(child, path)

    return list(walk(root, ()))


def plain(htmls):
    """The texts of a host's pages, by entropy over its different pages."""
    trees = [leaves(ElementTree.fromstring(h)) for h in htmls]
    contents = defaultdict(Counter)
    for tree in {tuple(t) for t in trees}:
        for node in {p[:k] for p, _ in tree for k in range(1, len(p) + 1)}:
            contents[node][tuple(t for p, t in tree if p[:len(node)] == node)] += 1
    varies = {}
    for node, counts in contents.items():
        n = sum(counts.values())
        if n >= 10:
            varies[node] = -sum(c / n * math.log(c / n) for c in counts.values()) / math.log(n)

    def goes(node, tree):
        below = [varies[q] for q in {p[:k] for p, _ in tree if p[:len(node)] == node for k in range(len(node), len(p) + 1)} if q in varies]
        return node in varies and max(below) < 0.1

    return ["\n\n".join(t for p, t in tree if not any(goes(p[:k], tree) for k in range(1, len(p) + 1))) for tree in trees]


def test_texts_match_a_plain_tree(spark, pages):
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)).collect()}
    for host in ("many.org", "copies.org", "few.org"):
        ours = [(i, h) for i, u, h in pages if host in u]
        assert [got[i] for i, _ in ours] == plain([h for _, h in ours])
    # The menu, its entry with a class of its own and the footer are gone from the large site; the copies keep all.
    assert all(len(got[i].split("\n\n")) == 3 and "Contact" not in got[i] and "rights" not in got[i] for i in range(60))
    assert len(got[70].split("\n\n")) == 9


def test_odd_pages(spark, pages):
    schema = "page_id long, url string, html string, host string, dull int, text string"
    rows = [(1, None, None, "a", 1, "b"), (1, None, None, "a", 1, "b"), (None, "x", "plain", None, None, None), (2, "http://a.b", "<p>" * 3000 + "deep", "", 0, "")]
    got = extract_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "url", "text"] and sorted(r.text for r in got.collect()) == ["", "", "deep", "plain"]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
