import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orbweaver.llm import substring_dedup as sub


def cut_by_hand(texts):
    """Compare every 100-byte string with all earlier ones."""
    seen, found = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - sub.LENGTH + 1):
            name = hashlib.blake2b(data[p:p + sub.LENGTH], digest_size=16).digest()
            if name in seen:
                gone[p:p + sub.LENGTH] = b"\1" * sub.LENGTH
            seen.add(name)
        runs = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        found[i] = (len(data), runs, bytes(c for c, g in zip(data, gone) if not g))
    return found


def found_cuts(docs, **options):
    rows = sub.remove_repeated_strings(docs, **options).collect()
    return {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in rows}


@pytest.mark.parametrize("group_edges", [sub.GROUP_EDGES, 1])
def test_matches_a_comparison_of_all_strings(spark, group_edges):
    draw = random.Random(5)
    parts = ["".join(draw.choice("abcdé \n") for _ in range(draw.randrange(20, 160))) for _ in range(30)] + ["a" * 150, "ab" * 90]
    texts = {i: None if i % 50 == 7 else "".join(draw.choice(parts)[draw.randrange(9):] for _ in range(draw.randrange(12))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert found_cuts(docs, group_edges=group_edges) == cut_by_hand(texts)


def test_corpus_matches_a_comparison_of_all_strings(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    assert found_cuts(docs) == cut_by_hand({r.doc_id: r.text for r in docs.collect()})


def test_odd_rows(odd_documents, no_documents):
    rows = sub.remove_repeated_strings(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    kept = {str(r.doc_id): len(r.kept) for r in rows}
    assert kept["7"] == 0 and kept["1"] > 0 and kept["2"] == kept["3"] == 0
    assert sub.remove_repeated_strings(no_documents).count() == 0
    assert sub.remove_repeated_strings(odd_documents.withColumn("text", F.lit("short"))).where("size(removed) > 0").count() == 0
