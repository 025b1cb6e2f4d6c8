import hashlib
import random

import numpy as np
import pytest

from quarry.llm.fingerprints import fingerprints, winnow
from tests.llm.helpers import ODD_TEXTS, documents, prose


def marks(text, gram, window):
    """Positions by the definition, with the operator's own hashes of single grams."""
    n = max(1, len(text) - gram + 1) if text else 0
    hashes = [int(winnow(text[i : i + gram], gram, 1)[0][0]) for i in range(n)]
    kept = []
    for i in range(max(1, n - window + 1) if n else 0):
        part = hashes[i : i + window]
        at = i + max(k for k, h in enumerate(part) if h == min(part))
        if not kept or kept[-1] != at:
            kept.append(at)
    return kept


@pytest.mark.parametrize("text", ["", "ab", "abcabcabcabcabcabcabc", "a" * 60, prose(3, 60), "\U0001f600é" * 30])
@pytest.mark.parametrize("window", [1, 4, 7, 8])
def test_marks_follow_the_definition(text, window):
    assert winnow(text, 5, window)[1].tolist() == marks(text, 5, window)


def test_shared_passages_share_a_mark():
    chance = random.Random(2)
    for seed in range(40):
        passage = prose(seed, 40)[: 10 + 30 - 1]
        a, b = (winnow(prose(chance.randrange(10**6), 30) + passage + prose(chance.randrange(10**6), 30))[0] for _ in "ab")
        assert len(np.intersect1d(a, b))


def test_edited_texts_and_next_documents(spark):
    texts = [*ODD_TEXTS, *(prose(i, 3 + i % 90) for i in range(1_300))]
    docs = documents(spark, texts).selectExpr("doc_id * 3 - 50 as doc_id", "text", "1 as stretch", "2 as after")
    rows = {(r.doc_id + 50) // 3: r for r in fingerprints(docs.repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after, r = text or "", texts[i - 1] or "", rows[i]
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), i
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert r.edited_fingerprint == winnow(edited)[0].astype(">u4").tobytes().hex()
    assert np.mean([rows[i].near_edited - rows[i].near_next for i in range(60, 1_300)]) > 0.4


def test_repeated_rows_one_row_and_none(spark):
    docs = documents(spark, ["some text", "other"])
    assert fingerprints(docs.union(docs)).count() == 4
    (one,) = fingerprints(docs.limit(1)).collect()
    assert one.edited_sha256 == hashlib.sha256(b"some tsom").hexdigest() and one.near_next == 1
    assert fingerprints(docs.limit(0)).count() == 0
