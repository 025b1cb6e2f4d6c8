import random

import corpus_pipeline
from quarry.llm import languages, quality, toxicity
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, prose

# Words of three invented languages, and invented insults.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schlo", "brech", "ung", "fen"], "cc": ["eau", "oix", "que", "lle"]}
INSULTS = ["dulgrap", "vexnog", "plimfash"]


def text_in(lang, chance, n):
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_single_and_mixed_texts(spark):
    chance = random.Random(1)
    rows = [(i, text_in(lang, chance, 40), lang, "web", 0) for i, lang in enumerate(list(SYLLABLES) * 30)]
    model = languages.learn(spark.createDataFrame(rows, DOCUMENTS))
    new = [(i, text_in(lang, chance, 12), lang, "web", 0) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = languages.identify(spark.createDataFrame(new, DOCUMENTS), model).select("lang", "found.*").collect()
    assert all(r.lang == r.lang_pred and r.languages == [r.lang] and r.score > 0.9 for r in found)
    mixed = spark.createDataFrame([(0, text_in("aa", chance, 60) + ". " + text_in("cc", chance, 30), "", "", 0)], DOCUMENTS)
    (r,) = languages.identify(mixed, model).select("found.*").collect()
    assert r.languages == ["aa", "cc"] and abs(r.score - 2 / 3) < 0.05


def test_pipeline_keeps_mixed_texts_and_drops_unknown_languages(spark):
    chance = random.Random(4)
    known = [(i, text_in(lang, chance, 40), lang, "web", 0) for i, lang in enumerate(list(SYLLABLES) * 30)]
    mixed = " ".join(text_in(lang, chance, 15) for lang in SYLLABLES)
    # The last texts are made up: letters that no learned language has, and no letters.
    new = [(1_000, mixed, None, "web", 0), (1_001, "жщю цъы эйф шчг " * 5, None, "web", 0), (1_002, "12 !?", None, "web", 0)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(known + new, DOCUMENTS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(len(known)), 1_000]


def test_language_of_odd_rows(spark):
    rows = [(i, t, "aa" if i % 2 else None, "web", 0) for i, t in enumerate([*ODD_TEXTS, "12 34 !?"])]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as found")
    out = languages.identify(docs.union(docs), languages.learn(docs)).select("text", "found.*").collect()
    assert len(out) == 2 * len(rows)
    for r in out:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1
    none = languages.identify(docs, languages.learn(docs.limit(0))).select("found.*").collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_quality_on_held_out_texts(spark):
    good = [(i, prose(i, 60), 1) for i in range(150)]
    junk = [(1_000 + i, " | ".join(prose(500 + i, 30).split()) if i % 2 else " ".join([prose(500 + i, 1)] * 60), 0) for i in range(150)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string, label int")
    model = quality.learn(rows.where("doc_id % 3 > 0"), "label")
    out = quality.score(rows.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in out) >= 0.97 * len(out)


def test_toxicity_on_held_out_texts_with_altered_insults(spark):
    def with_word(seed, word):
        words = prose(seed, 50).split()
        return " ".join([*words[:20], word, *words[20:]])

    bad = [(i, with_word(i, INSULTS[i // 3 % 3]), 1) for i in range(300)]
    fine = [(1_000 + i, prose(2_000 + i, 50), 0) for i in range(600)]
    rows = spark.createDataFrame(bad + fine, "doc_id long, text string, toxic int")
    model = toxicity.learn(rows.where("doc_id % 3 > 0"))
    altered = ["vexxnog", "p.l.i.m.f.a.s.h", "dul-grap", "v e x n o g", "plimmfash", "DULGRAP!", "dulqgrap"]
    new = spark.createDataFrame([(i, with_word(9_000 + i, w), 1) for i, w in enumerate(altered * 5)], rows.schema)
    out = toxicity.score(rows.where("doc_id % 3 = 0").union(new), model).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in out) >= 0.97 * len(out)


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, label int")
    docs = docs.selectExpr("*", "'x' as score", "1 as half")
    for learn, score in ((lambda d: quality.learn(d, "label"), quality.score), (lambda d: toxicity.learn(d, "label"), toxicity.score)):
        for model in (learn(docs), learn(docs.limit(0)), learn(docs.where("label = 1"))):
            out = score(docs.union(docs), model).collect()
            assert len(out) == 2 * len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in out)
        assert score(docs.limit(0), model).count() == 0
