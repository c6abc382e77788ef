import random
import re

import pyarrow as pa
import pytest

from orbweaver.llm import textbatch as tb

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("seed", range(5))
def test_words_and_shingles_match_a_regular_expression(seed):
    draw = random.Random(seed)
    texts = ["".join(draw.choice("ab \n\t\ré ") for _ in range(draw.randrange(14))) for _ in range(400)] + [None, ""]
    data, offsets = tb.text_buffer(pa.array(texts))
    words = tb.split_words(data, offsets)
    expected = [[w.encode() for w in WORD.findall(t or "")] for t in texts]
    assert [bytes(data[a:b]) for a, b in zip(words.start, words.end)] == sum(expected, [])
    for n in (1, 2, 5):
        codes, _ = tb.shingles(words, n)
        windows = [tuple(w[i:i + n]) for w in expected for i in range(len(w) - n + 1)]
        assert len(codes) == len(windows)
        assert len(set(codes.tolist())) == len(set(windows)) == len(set(zip(codes.tolist(), windows)))


def test_slices_cover_all_texts_in_order_and_never_cut_one():
    texts = pa.array(["a" * n for n in (5, 0, 30, 3, 3, 3)]).slice(1)
    seen = [(first, end, bytes(data), offsets.tolist()) for first, end, data, offsets in tb.slices(texts, 8)]
    assert [s[:2] for s in seen] == [(0, 1), (1, 2), (2, 4), (4, 5)]
    assert b"".join(s[2] for s in seen) == b"a" * 39
