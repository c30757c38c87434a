"""Counts of any size in the language model's files."""

import numpy as np

from songmood.llm.language_model import BigramModel, _stored


def test_counts_beyond_32_bits_are_kept(tmp_path):
    keys, counts = np.array([5, 9, 2**63], np.uint64), np.array([1, 2**40, 3])
    small, large = _stored(str(tmp_path), keys, [np.minimum(counts, 7)]), _stored(str(tmp_path), keys, [counts])
    assert (small[1:], large[1:]) == (["<u8", "<u4"], ["<u8", "<i8"])
    for file, want in ((small, [0, 7, 3]), (large, [0, 2**40, 3])):
        model = BigramModel(str(tmp_path), 1, {0: file}, {}, *[0] * 4, [], [])
        assert model._find(model.pair_files, 1, np.array([6, 9, 2**63], np.uint64))[0].tolist() == want
