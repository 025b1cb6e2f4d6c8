import os
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.packing import pack, plan_slots, text_encoder, tokenised_pieces
from tests.llm.helpers import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    *ODD_TEXTS, "Don't STOP, it's 12.5% of naïve Straße\r\nwe'LL", "a  b   c", "<|endoftext|> x<|startoftext|>y",
    "a b c", "ΑΣ ΣΑΣ İstanbul", "日本語 текст", "ö ño", "́ alone", "'s 's' 're're", "½ ² Ⅷ",
]


def as_ids(data: bytes) -> list[int]:
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


def test_word_by_word_ids_are_the_tokenizers_own():
    encode, whole = text_encoder(FILE), Tokenizer.from_file(FILE)
    for text in TEXTS:
        assert as_ids(encode(text or "")) == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_frequent_parts_are_encoded_once_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(packing, "PARTS_KEPT", 8)
    encoded = []
    known = packing.RememberedIds(lambda part: encoded.append(part) or [len(part), 70_000])
    for i in range(100):
        assert as_ids(known["the"]) == [3, 70_000] and as_ids(known[f"rare{i:02}"]) == [6, 70_000]
    assert encoded.count("the") == 1 and len(encoded) == 101
    assert len(known) + len(known.older) <= 8


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 4, 7: 3, 3: 9, 1: 2}, {4: 7, 3: 1}, {i: 3 * i for i in range(1, 11)}])
def test_plan_is_best_fit_item_by_item(counts):
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = min((r for r in rooms if r >= length), default=None)
            if fit is None:
                rooms.append(10 - length)
            else:
                rooms[rooms.index(fit)] = fit - length
    used = defaultdict(list)
    for length, _, pieces, first, each, before in plan_slots(counts, 10):
        for k in range(pieces):
            used[first + k // each].append((before + k % each * length, length))
    assert len(used) == len(rooms)
    for spans in used.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
        assert sum(spans[-1]) <= 10


def test_packing_keeps_every_token_once(spark):
    texts = TEXTS + [prose(i, 5 + 37 * i % 900) for i in range(120)]
    docs = documents(spark, texts).selectExpr("*", "1 as piece", "2 as length")
    rows = pack(tokenised_pieces(docs.union(docs.limit(3)), FILE)).collect()
    whole, by_sequence = Tokenizer.from_file(FILE), defaultdict(list)
    lengths, seen = {}, defaultdict(int)
    for r in rows:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[r.start : r.start + r.length]
        assert (r.start, r.length) == (2048 * r.piece, min(2048, len(ids) - r.start))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] = len(ids)
        seen[r.doc_id] += r.length
    assert all(seen[i] == n * (2 if i < 3 else 1) for i, n in lengths.items()) and len(lengths) == len(texts)
    for spans in by_sequence.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 2048
    assert len(by_sequence) <= 1.02 * sum(seen.values()) / 2048 + 1


def test_no_documents(spark):
    assert pack(tokenised_pieces(documents(spark, []), FILE)).count() == 0
