import re
from collections import defaultdict

from orbweaver.llm import decontamination as dec

QUESTION = "If Anna buys 12 apples for 3 dollars each and then gives 5 apples to Tom, how much did Anna pay for 12 apples in total?"
ASKED_AGAIN = "If Peter buys 40 apples for 7 dollars each and then gives 9 apples to Sue, how much did Peter pay for 40 apples in total?"
OTHER_QUESTION = ASKED_AGAIN.replace("did Peter pay for 40", "did Karl pay for 41")


def found_in(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.document.id, r.item.id) for r in dec.contaminated(docs, benchmark).collect()}


def test_same_question_with_other_values(spark):
    texts = [QUESTION, "Before. " + ASKED_AGAIN + " After.", OTHER_QUESTION, QUESTION + " " + OTHER_QUESTION, "Nothing of it.", None, "", QUESTION.upper()]
    assert found_in(spark, texts, [QUESTION, None, "too short"]) == {(0, 0), (1, 0), (3, 0), (7, 0)}


def test_short_items_are_found_whole(spark):
    texts = ["He asked: what is 2+2? Nobody knew.", "What is 7+1?", "what is it", "Define entropy.", "define", "", None, "too short"]
    assert found_in(spark, texts, ["What is 2+2?", "Define entropy.", "", "  ", None, QUESTION]) == {(0, 0), (1, 0), (3, 1)}


def test_names_that_open_sentences(spark):
    # questions made up for this test
    items = ["Tom has 5 apples in his bag. Mary has twice as many apples as Tom. Mary gives 3 of them away. How many apples does Mary have now?",
             "Natalia sold 48 clips to her friends in April. Natalia then sold half as many clips in May. How many clips did Natalia sell in total?"]
    again = [items[0].replace("Tom", "Ben").replace("Mary", "Lucy").replace("5", "9").replace("3", "4"),
             items[1].replace("Natalia", "Ruth").replace("48", "62")]
    mixed_up = items[0].replace("Mary has", "Lucy has").replace("Mary gives", "Sue gives").replace("does Mary", "does Ann").replace("as Tom", "as Jim")
    texts = [*again, *[t.lower() for t in items], *[t.replace(" Mary", "\nMary").replace(" Natalia", "\nNatalia") for t in items], mixed_up]
    assert found_in(spark, texts, items) == {(i, i % 2) for i in range(6)}


def test_corpus_matches_shingle_containment(spark, sf_mid):
    word = re.compile("[^\x20\x09-\x0D]+")
    shingles = lambda text: {tuple(w[i:i + 5]) for w in [word.findall((text or "").lower())] for i in range(len(w) - 4)}
    items = {r.item_id: shingles(r.text) for r in spark.read.parquet(sf_mid + "/benchmark.parquet").collect()}
    holders = defaultdict(set)
    for i, s in items.items():
        for x in s:
            holders[x].add(i)
    expected = set()
    for r in spark.read.parquet(sf_mid + "/documents.parquet").collect():
        count = defaultdict(int)
        for x in shingles(r.text):
            for i in holders.get(x, ()):
                count[i] += 1
        expected |= {(r.doc_id, i) for i, n in count.items() if n >= 0.8 * len(items[i])}
    assert expected and {(r.doc_id, r.item_id) for r in dec.run_benchmark_decontamination(spark, sf_mid).collect()} == expected


def test_odd_rows(spark, odd_documents, no_documents):
    text = odd_documents.where("doc_id = 7").first().text
    benchmark = spark.createDataFrame([(None, text), (None, text), (3, None), (4, "")], "item_id bigint, text string")
    kept = dec.drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "5", "6", "None"]
    assert dec.drop_contaminated(no_documents, benchmark).count() == 0
    assert dec.drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
