import random

from quarry.llm.components import connected_components
from quarry.llm.near_texts import near_texts
from tests.llm.helpers import ODD_TEXTS, components, documents, prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    return sets, components(links, range(len(texts)))


def edited(text, seed, changes):
    words, chance = text.split(), random.Random(seed)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(999)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    base = [prose(i, 150) for i in range(12)]
    texts = base + [edited(b, 10 * i + k, k) for i, b in enumerate(base) for k in range(8)]
    texts += [edited(base[0], 500 + k, 1 + k % 6) for k in range(60)] + ODD_TEXTS
    texts += [base[1].upper(), "  " + base[2].replace(" ", "\n"), "one two", "One  TWO", "one two three"]
    for width, percent in ((3, 85), (5, 80)):
        sets, top = expected(texts, width, percent)
        docs = documents(spark, texts).selectExpr("*", "1 as bands", "2 as component")
        rows = {r.doc_id: r for r in near_texts(docs, width, percent).collect()}
        assert len(rows) == len(texts)
        for i, s in enumerate(sets):
            assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(s), top[i], top[i] == i), i


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50)])
    twice = docs.union(docs).union(docs.limit(1).selectExpr("cast(null as bigint)", "text", "lang", "source", "n_chars"))
    rows = near_texts(twice).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.component_id, r.kept) for r in rows if r.doc_id is not None) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 0, False), (2, 0, False)]
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_texts(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_cycles(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(0, k) for k in range(1, 40)] + [(70, 71), (71, 72), (72, 70), (9, 9)]
    links += [(chance.randrange(200, 400), chance.randrange(200, 400)) for _ in range(120)]
    chance.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    want = components(links, {x for pair in links for x in pair})
    assert {r.node: r.component for r in connected_components(df).collect()} == {n: t for n, t in want.items() if n != t}
