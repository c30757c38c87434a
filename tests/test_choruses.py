"""Choruses against a search over all runs of lines, and against pages whose tags are known."""

import random

from songmood.operators.choruses import find_choruses, repeated_block


def plain(lines):
    best = None
    for n in range(2, len(lines) // 2 + 1):
        for i in range(len(lines) - n + 1):
            times, at = 0, 0
            while at + n <= len(lines):
                hit = lines[at:at + n] == lines[i:i + n]
                times, at = times + hit, at + (n if hit else 1)
            if times > 1 and (best is None or (n * times, -n, -i) > best[0]):
                best = (n * times, -n, -i), (i + 1, n, times)
    return best and best[1]


def test_blocks_match_a_search_of_all_runs():
    rng = random.Random(1)
    for _ in range(400):
        lines = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 18))]
        assert repeated_block(lines) == plain(lines), lines
    assert repeated_block(list("abcab")) == (1, 2, 2)


def test_choruses_of_pages(spark):
    verse = "\n".join
    chorus = ["Oh, the sun", " it rises ", "over me"]
    tagged = verse(["Sun Lyrics", "[Verse 1]", "one", "two", "[Chorus]", *chorus, "", "[Verse 2]", "three", "[Chorus]", *(x.upper() for x in chorus)])
    bare = verse(x for x in tagged.split("\n") if not x.startswith("["))
    rows = [(1, tagged), (2, bare.replace("\n", "\r\n")), (3, "Header only"), (4, "No Lyrics\na\nb\nc"), (5, None)]
    got = {r.lyric_id: tuple(r)[1:] for r in find_choruses(spark.createDataFrame(rows, "lyric_id long, raw_lyrics string")).collect()}
    assert got == {k: (3, 3, 2, "Oh, the sun\nit rises\nover me") for k in (1, 2)}
