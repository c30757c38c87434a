"""Memory of the Python workers that Spark keeps for later tasks."""

import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from songmood.llm import words


def test_memory_is_returned_once_texts_are_read(monkeypatch):
    calls = []
    monkeypatch.setattr(words, "release_memory", lambda: calls.append(1), raising=False)
    assert [len(w.start) for w in words.words_of(pa.array(["a b", None, "c"]))] == [3]
    assert calls == [1]


@pytest.mark.skipif(sys.platform != "linux", reason="reads Linux's account of memory")
def test_freed_arrays_leave_no_memory_behind():
    def held():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    words.release_memory()
    before = held()
    arrays = [np.ones(10_000) for _ in range(2000)]  # 160 MB, each too small to be returned by itself
    last = np.ones(10_000)
    del arrays
    words.release_memory()
    assert held() - before < 40e6 and last[0] == 1
