import random

import pytest

from orbweaver.llm import line_dedup


def kept_by_hand(texts, least):
    """Delete every line inside a run of ``least`` characters that also stands earlier."""
    lines = {i: text.split("\n") for i, text in texts.items() if text is not None}
    seen, runs = {}, []
    for i in sorted(lines):
        filled = [k for k, line in enumerate(lines[i]) if line.strip(" \t\r\x0b\x0c")]
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(lines[i][k] for k in filled[a:b + 1])
                if sum(map(len, run)) >= least:
                    seen.setdefault(run, (i, a))
                    runs.append((run, i, a, filled[a:b + 1]))
    gone = {(i, k) for run, i, a, ks in runs if seen[run] < (i, a) for k in ks}
    return {i: "\n".join(line for k, line in enumerate(ls) if (i, k) not in gone) for i, ls in lines.items()}


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_comparison_of_all_runs(spark, seed):
    draw = random.Random(seed)
    stock = ["x" * n + str(k) for k, n in enumerate((1, 3, 8, 15, 30, 60))] + ["", "  "]
    texts = {i: "\n".join(draw.choice(stock) for _ in range(draw.randrange(9))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found, _ = line_dedup.delete_repeated_runs(docs, 20)
    filled = lambda kept: {i: [line for line in text.split("\n") if line.strip()] for i, text in kept.items()}
    assert filled({r.doc_id: r.text for r in found.collect()}) == filled(kept_by_hand(texts, 20))


def test_corpus_matches_a_comparison_of_all_runs(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf_small + "/documents.parquet").collect()}
    short = {i: t for i, t in texts.items() if t.count("\n") < 40}
    docs = spark.createDataFrame(list(short.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_runs(docs)[0].collect()}
    assert found == kept_by_hand(short, line_dedup.LEAST_CHARACTERS)


def test_odd_rows(odd_documents, no_documents):
    found, removed = line_dedup.delete_repeated_runs(odd_documents)
    assert found.columns == [*odd_documents.columns, removed]
    texts = [(r.doc_id, r.text) for r in found.collect()]
    assert texts.count((2, None)) == 1 and texts.count((3, "")) == 1 and texts.count((7, "")) == 1
    assert [bool(t) for i, t in texts if i == 1] == [True, True]  # rows that repeat id and text are one document
    assert line_dedup.delete_repeated_runs(no_documents)[0].count() == 0
