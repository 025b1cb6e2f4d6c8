import random
from itertools import combinations
from urllib.parse import urlsplit

from quarry.llm.url_filter import common_parts, filter_urls, mine_rules, with_items


def test_rules_and_mined_combinations(spark):
    urls = [f"http://s{i % 40}.example.{'net' if i % 4 == 0 else 'com'}/{'de' if i % 3 else 'fr'}/{i}?a=1#b" for i in range(400)]
    urls += ["https://EXAMPLE.org/en/1x", "http://a.b.example.org/es/", "http://notexample.org/es/", "http://x.org", "http://x.org/#/es/"]
    odd = [None, "", "no address", "://", "http://", "http://example.org?x=/es/", "a://b://c/d", "http://É.com/fr/ü", "http://h/" + "w/" * 3_000]
    rows = list(enumerate([*urls, *odd]))
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 as host", "2 as verdict", "3 as parts")
    out = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(out) == len(rows)
    for i, url in rows[: len(urls)]:
        parts = urlsplit(url)
        assert (out[i].host, out[i].path) == (parts.netloc.lower(), parts.path)
        if i < 400 and i % 4:
            assert (out[i].rule, out[i].verdict) == (("com/de/", "block") if i % 3 else ("com/fr/", "allow"))
        elif i < 400:
            assert out[i].rule is None and out[i].verdict == ("block" if i % 3 else "allow") and out[i].mined
    assert [out[i].rule for i in range(400, 405)] == ["example.org/en/1", "example.org/es/", "org/", None, "org/"]
    assert [(out[i].host, out[i].path) for i in range(405, 412)] == [
        ("", ""), ("", ""), ("", ""), ("", ""), ("", ""), ("example.org", ""), ("b:", "//c/d")]
    assert {r.verdict for r in out.values()} == {"allow", "block"}


def test_repeated_rows_none_and_no_rule_that_fits(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x"), (2, None)], "page_id long, url string")
    assert sorted((r.page_id, r.verdict) for r in filter_urls(pages).collect()) == [(1, "allow"), (1, "allow"), (2, "allow")]
    assert [r.rule for r in filter_urls(pages.where("page_id = 2")).collect()] == [None]
    assert filter_urls(pages.limit(0)).count() == 0


def test_mined_rules_equal_those_of_all_combinations(spark):
    chance, least, sure = random.Random(3), 4, 0.7
    rows = []
    for i in range(150):
        parts = [p for p in "abcdef" if chance.random() < 0.4]
        parts += ["/x", "/y", "/z"] if i % 7 == 0 else []  # always together
        block = 0.3 + 0.3 * ("a" in parts) + 0.3 * ("b" in parts and "c" in parts) - 0.3 * ("/x" in parts) + ("f" in parts)
        rows.append((i, parts, "block" if chance.random() < block else "allow"))
    found = {}
    for size in range(1, 10):
        for rule in combinations([*"abcdef", "/x", "/y", "/z"], size):
            says = [v for _, parts, v in rows if set(rule) <= set(parts)]
            for verdict in ("allow", "block"):
                if says.count(verdict) >= least and says.count(verdict) >= sure * len(says):
                    found[frozenset(rule), verdict] = says.count(verdict) / len(says)
    first = {p: "/x" if p in ("/y", "/z") else p for p in [*"abcdef", "/x", "/y", "/z"]}
    expected = {
        (frozenset(first[p] for p in rule), verdict, round(share, 9)) for (rule, verdict), share in found.items()
        if not any(other < rule and says == verdict and as_sure >= share for (other, says), as_sure in found.items())}
    decided = spark.createDataFrame(rows, "row long, parts array<string>, verdict string")
    common = common_parts(decided, least)
    mined = mine_rules(with_items(decided, common), common, len(rows), least, sure).collect()
    assert len(mined) == len(expected) > 5
    assert {(frozenset(r.parts), r.says, round(r.confidence, 9)) for r in mined} == expected


def test_long_shared_paths_are_one_part(spark):
    shared = "/".join(f"part{chr(97 + k)}" for k in range(26))
    urls = [f"http://a{i}.com/{'de' if i % 2 else 'fr'}/{shared}" for i in range(100)]
    urls += [f"http://verdict=allow.b{i}.net/{shared}/de" for i in range(10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(out) == 110 and all(out[i].verdict == "block" and out[i].mined == ["/de"] for i in range(100, 110))
