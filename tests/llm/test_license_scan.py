import re

from quarry.llm.license_scan import CONTAINED, TEMPLATES, scan_licenses
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def template_labels(text):
    """All stretches against all templates."""
    words, labels = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set()
    for label, template in TEMPLATES:
        wanted, length = set(template.split()), int(1.5 * len(template.split()))
        if any(len(wanted & set(words[i : i + length])) >= CONTAINED * len(wanted) - 1e-9 for i in range(len(words))):
            labels.add(label)
    return labels


def test_notices_equal_those_of_all_stretches(spark):
    texts = [
        *ODD_TEXTS, "Released under the MIT License.", "under the\nMIT-license and under THE mit license!", "CC BY-NC 4.0",
        "Licensed under the Apache License, Version 2.0", "Apache License, Version 20", "license MIT the under released",
        "under the mit licen\u017fe", "under the mit license".replace("i", "\u0130"), "apache license version 2\u212a",
    ]
    for k, (_, template) in enumerate(TEMPLATES):
        words = template.split()
        texts += [f"{prose(k, 30)} {template.upper()} {prose(k + 50, 30)}", " ".join(words[1:]), " ".join(words[: len(words) // 2]),
                  f" {prose(k, 4)} ".join(words), " ".join([*words[:-3], "oddly", *words[-3:]])]
    docs = documents(spark, texts).selectExpr("*", "1 as row", "2 as words", "3 as hits")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, r = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), rows[i]
        places = [k for p in ("under the mit license", "apache license version 2", "cc by nc")
                  for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        base = set(filter(None, r.base_labels.split(",")))
        assert set(filter(None, r.labels.split(","))) == base | template_labels(text), text
        assert (r.score >= CONTAINED) == bool(r.labels)


def test_repeated_rows_and_none(spark):
    docs = documents(spark, ["released under the mit license", None])
    assert scan_licenses(docs.union(docs)).count() == 4
    assert scan_licenses(docs.limit(0)).count() == 0


def test_long_text_of_notices_takes_time_in_proportion(spark):
    notice = TEMPLATES[1][1]
    texts = [" ".join([notice] * 6_000), f"{notice} {prose(1, 40)} " * 50]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert found[0].n_words == 6_000 * len(notice.split())
    assert found[0].labels == found[1].labels == "mit"
    # Every place of a notice counts, also where blocks of words meet.
    starts = {n["at"] for n in found[1].notices}
    assert {k * (len(notice.split()) + 40) for k in range(50)} <= starts
