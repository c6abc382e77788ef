import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orbweaver.llm import packing


@pytest.fixture(scope="module")
def general():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_equal_those_of_the_general_tokenizer(general):
    texts = ["", "Hello  world's 12,5 €\r\n\n", "<|endoftext|> é ñ 漢字 🙂 x", " " * 5000 + "x", "a" * 5000, "​　 á"]
    fast = packing.ByteTokenizer(os.environ["TOKENIZER_DIR"])
    for text in texts:
        assert fast.ids(text).tolist() == general.encode(text, add_special_tokens=False).ids == fast.general_ids(text).tolist()


def test_end_markers_get_their_own_id_on_request(spark, write_tables):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a <|endoftext|> b"
    own = plain.encode(text, add_special_tokens=False).ids
    assert 50256 in own
    assert packing.ByteTokenizer(os.environ["TOKENIZER_DIR"], marker_ids=True).ids(text).tolist() == own
    folder = write_tables(documents=spark.createDataFrame([(1, text)], "doc_id bigint, text string"))
    assert packing.run_best_fit_packing(spark, folder).first().ids_crc32 == zlib.crc32(np.array([*own, 0], "<u4"))


@pytest.mark.parametrize("count", [1, 40, 5000])
def test_plan_places_every_length_near_the_lower_bound(count):
    lengths = np.clip(np.random.default_rng(count).lognormal(4.5, 1, count).astype(int), 1, 512)
    histogram = Counter(lengths.tolist())
    plan = packing.plan_sequences(histogram, 512, rounds=200)
    placed = Counter()
    for held, times in plan.items():
        assert sum(held) <= 512
        placed.update({length: n * times for length, n in Counter(held).items()})
    assert placed == histogram
    assert sum(plan.values()) <= 1.01 * lengths.sum() / 512 + 1


def test_pieces_hold_every_token_once_without_gaps(spark, sf_small, general):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    rows = packing.pack(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.offset + rows.length
    assert (ends <= packing.SEQUENCE_TOKENS).all()
    before = ends.groupby(rows.sequence_id).shift(fill_value=0)
    assert (rows.offset == before).all()
    texts = dict(docs.select("doc_id", "text").collect())
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array(general.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == packing.SEQUENCE_TOKENS).all()
        assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in pieces.itertuples())


def test_odd_rows(odd_documents, no_documents):
    rows = packing.pack(odd_documents).collect()
    assert sorted(str(r.doc_id) for r in rows if r.piece == 0) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert [r.length for r in rows if r.doc_id in (2, 3)] == [1, 1]
    assert packing.pack(no_documents).count() == 0
