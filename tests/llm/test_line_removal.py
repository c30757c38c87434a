"""Common lines against a plain count over small, odd documents."""

import random
from collections import defaultdict

import pytest

from songmood.llm.lines import without_common_lines

BLANK = " \t\x0b\f\r"


def plain(rows, min_chars=20, min_documents=3):
    """What is left of each (id, text), in order."""
    def key(line):
        stripped = line.strip(BLANK)
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in stripped)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = -1 if i is None else i
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == own]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: a footer on all, a banner in other case, lines repeated within a page."""
    rng = random.Random(3)
    pool = [f"Line number {k} of the shared pool" for k in range(30)] + ["short", "", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "x" * 20, "y" * 19]
    texts = ["\n".join(rng.choice([str.upper, str, lambda x: f" \t{x}\r"])(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    found = [(k, f"{t}\nAll rights to this page are reserved") for k, t in enumerate(texts)]
    long = "\n".join(f"one of very many lines: {k}" for k in range(50_000)) + "\nAll rights to this page are reserved"
    return found + [found[5], (5, "Another text under a known id, with a line\n" + pool[3]), (None, found[7][1]), (None, None), (91, ""), (92, None), (93, "\n\n"), (94, long)]


def test_lines_match_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, line string, n_lines int").repartition(5)
    cut = without_common_lines(docs)
    assert cut.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cut.collect()), key=repr)
    assert got == plain(rows)
    assert sum(r[3] for r in got) > 100


def test_no_documents(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
