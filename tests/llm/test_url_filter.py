"""URL rules on written-out cases, and trees on URLs without a rule."""

from evidentia.llm.url_filter import judge_urls

CASES = {
    "http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://m.example.com/en/1#top": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "x://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
    "x://b.com?u=http://c.net/fr/": ("b.com", "", None, None),
    "x://b.com#a/b": ("b.com", "", None, None),
    "b.com/en/": ("", "", None, None),
    "://": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate([*CASES, *CASES])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = judge_urls(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = CASES[r.url]
        assert (r.judged.host, r.judged.path, r.judged.rule) == (host, path, rule)
        assert r.judged.verdict == verdict if verdict else r.judged.verdict in ("allow", "block")


def test_trees_learn_from_labelled_urls(spark):
    # made-up hosts: long ones with many digits are blocked by rule, short ones allowed
    rules = (("good.test/", "allow"), ("bad.test/", "block"))
    rows = [(f"http://{'ab' if i % 2 else f'x{i * 7919}y{i}z{i}'}.{'good' if i % 2 else 'bad'}.test/p/{i}",) for i in range(400)]
    rows += [("http://ab.else.test/p/3",), ("http://x791900y55z77.else.test/p/4",)]
    got = {r.url: r.judged.verdict for r in judge_urls(spark.createDataFrame(rows, "url string"), rules).filter("judged.rule is null").collect()}
    assert got == {"http://ab.else.test/p/3": "allow", "http://x791900y55z77.else.test/p/4": "block"}


def test_suffix_with_block_rules_only_is_no_evidence(spark):
    # made-up hosts: alike under both suffixes, and rules block one language of one suffix
    rows = [(f"http://site{i % 17}.{'net' if i % 3 else 'org'}/{'es' if i % 4 == 0 else 'en'}/{i}",) for i in range(1200)]
    rows += [(f"http://site{i % 17}.com/en/{i}",) for i in range(300)]
    judged = judge_urls(spark.createDataFrame(rows, "url string"), (("com/", "allow"), ("net/es/", "block")))
    others = judged.filter("judged.rule is null").groupBy("judged.verdict").count().collect()
    assert [r.verdict for r in others] == ["allow"]


def test_without_labels(spark):
    assert judge_urls(spark.createDataFrame([], "url string")).collect() == []
    assert judge_urls(spark.createDataFrame([("http://a.org/",)], "url string")).first().judged.verdict == "allow"
