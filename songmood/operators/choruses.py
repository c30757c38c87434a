"""Finds the chorus of a lyrics page from its repeated lines, without section tags."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import drop_header_line
from songmood.operators.profile import EDGE_SPACE


def repeated_block(lines: list[str]) -> tuple[int, int, int] | None:
    """(first line from 1, number of lines, times) of the run of two or more lines
    that covers most of a page by coming back; None if none does.

    Occurrences are counted from the top and don't overlap. Ties go to the
    shorter run, then to the earlier one. A run can only come back if its beginning does,
    so runs grow line by line from those that are left.
    """
    numbers: dict = {}
    run = [numbers.setdefault(line, len(numbers)) for line in lines]  # the run that starts at each line
    starts, length, best = range(len(lines)), 1, None
    while starts:
        seen: dict[int, list[int]] = {}  # first start, end of the last occurrence, times
        for i in starts:
            found = seen.setdefault(run[i], [i, 0, 0])
            if i >= found[1]:
                found[1:] = i + length, found[2] + 1
        if length > 1:
            for first, _, times in seen.values():
                if times > 1 and (best is None or (length * times, -length, -first) > best[0]):
                    best = (length * times, -length, -first), (first + 1, length, times)
        starts = [i for i in starts if seen[run[i]][2] > 1 and i + length < len(lines)]
        longer: dict = {}
        for i in starts:
            run[i] = longer.setdefault((run[i], lines[i + length]), len(longer))
        length += 1
    return best and best[1]


def find_choruses(pages: DataFrame) -> DataFrame:
    """(lyric_id, first_line, n_lines, times, chorus) of each page of ``pages``
    (lyric_id, raw_lyrics) with a repeated block. Tags and blank lines don't count."""
    body = F.replace(drop_header_line(F.col("raw_lyrics")), F.lit("\r"), F.lit(""))
    trimmed = F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, EDGE_SPACE, ""))
    kept = F.filter(trimmed, lambda line: (line != "") & ~(line.startswith("[") & line.endswith("]") & (F.char_length(line) >= 2)))

    @F.arrow_udf("first_line int, n_lines int, times int")
    def block(lines: pa.Array) -> pa.Array:
        found = [repeated_block(x.as_py() or []) for x in lines]
        return pa.array([b and dict(zip(("first_line", "n_lines", "times"), b)) for b in found],
                        pa.struct([("first_line", pa.int32()), ("n_lines", pa.int32()), ("times", pa.int32())]))

    lines = pages.select("lyric_id", kept.alias("lines"))
    found = lines.withColumn("b", block(F.transform("lines", F.lower))).filter(F.col("b").isNotNull())
    return found.select("lyric_id", "b.*", F.array_join(F.slice("lines", F.col("b.first_line"), F.col("b.n_lines")), "\n").alias("chorus"))
