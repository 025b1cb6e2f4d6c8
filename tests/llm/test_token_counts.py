import os
import random

import pytest
from tokenizers import Tokenizer

from quarry.llm.token_counts import PrefixCounter, chars_within, count_tokens, tokens_before
from tests.llm.helpers import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made up: endings, runs of spaces, special tokens and rare characters.
TEXTS = [
    "", " ", "   a", "a  \n\n  b\t\tc \n", "don't we'll they're I've x'r 're'll ''s !'s 's", "a\xa0 b \xa0\n c　d\x1c \x85 e!\x1c",
    "x<|endoftext|>y  <|endoftext|><|endoftext|> <|endoftext", "日本語 текст 123abc ½²Ⅷ", "é é K \U0001f600\U0001f468‍\U0001f469 ẞ",
    "-" * 300, "=" * 70 + " " * 90 + "x", "naïve Straße\r\n\r\n  12.5%", "\x00\x01 \x7f",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def all_counts(steps: bytes) -> list[int]:
    out = [0]
    for step in memoryview(steps).cast("b"):
        out.append(out[-1] + step)
    return out


def test_every_prefix_has_the_librarys_count(library):
    chance = random.Random(4)
    letters = " \n'aeltrsv-!1é世\U0001f600\xa0\t"
    drawn = ["".join(chance.choice(letters) for _ in range(40)) for _ in range(200)]
    counter = PrefixCounter(FILE)
    for text in [*TEXTS, *drawn]:
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert all_counts(counter.steps(text)) == want, repr(text)


def test_counts_and_budgets_of_documents(spark, library):
    texts = [*ODD_TEXTS, *TEXTS, prose(3, 400)]
    docs = count_tokens(documents(spark, texts).withColumnRenamed("lang", "steps"), FILE)
    rows = docs.select("doc_id", "tokens.*", tokens_before("tokens.steps", 7).alias("first"),
                       chars_within("tokens.steps", 5).alias("cut")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        assert r.n_tokens == size(text) and r.first == size(text[:7])
        assert size(text[: r.cut]) <= 5 and all(size(text[:n]) > 5 for n in range(r.cut + 1, min(len(text), r.cut + 50) + 1))


def test_no_documents(spark):
    assert count_tokens(documents(spark, []), FILE).count() == 0
