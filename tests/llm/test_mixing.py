from collections import Counter

import pytest

from quarry.llm.mixing import in_mixed_order, mix_sources, period_order, plan_runs, smoothed_shares
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, documents, prose


@pytest.mark.parametrize("shares", [[1], [1, 1], [3, 2, 5], [1, 1, 98], [333, 333, 334], [7, 1, 1, 1], [1] * 30 + [70]])
def test_every_source_stays_within_a_block_of_its_target(shares):
    order, taken = period_order(shares), Counter()
    assert len(order) == sum(shares)
    for slot, i in enumerate(order, 1):
        taken[i] += 1
        assert all(abs(taken[k] - slot * n / sum(shares)) < 1 for k, n in enumerate(shares))
    assert [taken[i] for i in range(len(shares))] == shares


def test_runs_use_every_slot_once_and_every_block():
    blocks, shares = [40, 3, 0, 17], [5, 3, 1, 1]
    seen = {}
    for i, first, n, start, period, places in plan_runs(blocks, shares):
        for k in range(n):
            slot = start + k // len(places) * period + places[k % len(places)]
            assert seen.setdefault(slot, (i, first + k)) == (i, first + k)
    assert sorted(seen) == list(range(60))
    assert Counter(i for i, _ in seen.values()) == {0: 40, 1: 3, 3: 17}


def test_mixture_holds_all_documents_in_their_shares(spark):
    texts = [prose(i, 40) for i in range(900)]
    rows = [(i, t, "en", "big" if i < 600 else "small" if i < 880 else None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mix_sources(docs, {"big": 50, "small": 45}, rest_share=5, block_size=1_000)
    out = mixed.select("row.doc_id", "source", "size", "slot", "before").collect()
    assert sorted(r.doc_id for r in out) == list(range(900))
    out.sort(key=lambda r: (r.slot, r.before))
    sizes = Counter()
    for r in out[: 300]:
        sizes[r.source] += r.size
    total = sum(sizes.values())
    # A block of target, and the document that crosses a block's end.
    assert abs(sizes["big"] - 0.5 * total) < 2_500 and abs(sizes["small"] - 0.45 * total) < 2_500
    ordered = [r.doc_id for r in in_mixed_order(mixed).collect()]
    assert ordered == [r.doc_id for r in out]


def test_each_of_many_small_sources_keeps_its_weight(spark):
    names = ["big"] * 900 + [None] * 450 + [f"small {i % 150}" for i in range(900)]
    docs = spark.createDataFrame([(i, prose(i, 40), "en", name, 0) for i, name in enumerate(names)], DOCUMENTS)
    mixed = mix_sources(docs, smoothed_shares(docs), block_size=1_000)
    out = sorted(mixed.select("row.doc_id", "source", "size", "slot", "before").collect(), key=lambda r: (r.slot, r.before))
    assert [r.source for r in sorted(out, key=lambda r: r.doc_id)] == names
    assert sorted({r.slot for r in out}) == list(range(max(r.slot for r in out) + 1))
    whole, read = Counter(), Counter()
    for r in out:
        whole[r.source] += r.size
    weight = {name: n ** 0.5 for name, n in whole.items()}
    # Until the small sources run out, each is within a block, and the document that crosses its end.
    for n, r in enumerate(out[:850], 1):
        read[r.source] += r.size
        if n % 50 == 0:
            total = sum(read.values())
            assert all(abs(read[k] - total * w / sum(weight.values())) < 1_300 for k, w in weight.items())


def test_odd_rows_and_clashing_names(spark):
    docs = documents(spark, ODD_TEXTS + ODD_TEXTS).selectExpr("*", "1 as slot", "2 as size", "'x' as row", "3 as cell")
    mixed = mix_sources(docs.union(docs), smoothed_shares(docs))
    assert mixed.count() == 4 * len(ODD_TEXTS)
    assert in_mixed_order(mixed).columns == docs.columns
    empty = docs.limit(0)
    assert mix_sources(empty, smoothed_shares(empty)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": 0})
