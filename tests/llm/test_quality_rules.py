import re
from collections import Counter

from pyspark.sql import functions as F

from orbweaver.llm import quality_rules as rules
from llm_texts import sentences

WORD = re.compile("[^\x20\x09-\x0D]+")


def base_by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_measures_match_a_plain_count(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b\na b\n\na b"), (-4, "é# é# é# é# é# é# é#\n"), (-5, "\n x \n x \n x ")], docs.schema)
    rows = docs.union(extra).select("text", rules.measures(F.col("text")).alias("m")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert all(tuple(r.m[n] for n in names) == base_by_hand(r.text) for r in rows)


def test_ranges_follow_each_source(spark, write_tables):
    """Long words are usual in one source and stand out in the other."""
    plain = [(i, sentences(i, 40), "en", "news") for i in range(300)]
    chemical = [(1000 + i, " ".join("x" * 12 + w for w in sentences(i, 40).split()), "en", "patents") for i in range(300)]
    stray = [(5000, chemical[0][1], "en", "news"), (5001, chemical[0][1] + " ", "en", "patents"), (5002, "### " * 20 + sentences(1, 40), "en", "news")]
    folder = write_tables(documents=spark.createDataFrame(plain + chemical + stray, "doc_id bigint, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in rules.run_quality_rules(spark, folder).collect()}
    assert not kept[5000] and kept[5001] and not kept[5002]
    assert all(kept[i] for i, *_ in plain + chemical)


def test_one_more_document_hardly_moves_a_range(spark):
    """A source of long words within a language of short ones, at growing sizes."""
    def highest(n):
        rows = [("en", "news", i, " ".join(sentences(i, 40).split())) for i in range(600)]
        rows += [("en", "patents", i, " ".join("x" * 12 + w for w in sentences(i, 40).split())) for i in range(n)]
        docs = spark.createDataFrame(rows, "lang string, source string, doc_id bigint, text string")
        limits = rules.fit_thresholds(docs.select("lang", "source", rules.measures(F.col("text")).alias("m")))
        return limits.where("source = 'patents'").first().word_length_high

    few, below, above, many = (highest(n) for n in (20, 199, 200, 2000))
    assert few < below < many and abs(above - below) < 0.05


def test_verdicts_match_a_plain_calculation(spark, sf_mid):
    """Exact quartiles in place of sketches; documents close to a limit may go either way."""
    docs = spark.read.parquet(sf_mid + "/documents.parquet").select("doc_id", "text", "lang", "source")
    judged, m, kept = rules.judge(docs)
    rows = judged.select("doc_id", "lang", "source", F.col(m).alias("m"), F.col(kept).alias("kept")).toPandas()
    count = {name: rows.m.map(lambda r, name=name: r[name]) for name in rules.MEASURES}
    failed = (count["n_words"] < 10) | (100 * count["n_repeat_words"] > 20 * count["n_words"])
    assert not rows.kept[failed].any()
    signals = {"word_length": count["word_chars"] / count["n_words"].clip(lower=1), "echo_share": count["n_echoes"] / count["n_words"].clip(lower=1),
               "symbol_share": count["n_symbols"] / count["word_chars"].clip(lower=1), "capital_share": count["n_capitals"] / count["word_chars"].clip(lower=1)}
    usual, clear = ~failed, ~failed
    for name, least in rules.SIGNALS.items():
        values, good = signals[name], ~failed
        for (lang, source), group in rows[good].groupby(["lang", "source"]):
            in_lang = values[good & (rows.lang == lang)]
            q = [None] * 3
            for i, share in enumerate((0.25, 0.5, 0.75)):
                wider = (len(in_lang) * in_lang.quantile(share) + 200 * values[good].quantile(share)) / (len(in_lang) + 200)
                q[i] = (len(group) * values[group.index].quantile(share) + 200 * wider) / (len(group) + 200)
            low, high = q[1] - 6 * max(q[1] - q[0], least), q[1] + 6 * max(q[2] - q[1], least)
            own = values[group.index]
            usual[group.index] &= own.between(low, high)
            clear[group.index] &= ((own - low).abs() > 0.05 * (high - low)) & ((own - high).abs() > 0.05 * (high - low))
    assert clear[~failed].mean() > 0.9
    assert (rows.kept[clear] == usual[clear]).all()


def test_odd_rows(odd_documents, no_documents):
    kept = rules.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "5", "7", "None"]
    assert rules.keep_good(no_documents).count() == 0
