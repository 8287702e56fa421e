"""URL parts, rules and the classifier on made-up URLs."""

from __future__ import annotations

from tessera.llm import url_filter as uf

RULES = [uf.Rule("allow", "com", "/"), uf.Rule("block", "example.com", "/en/"),
         uf.Rule("allow", "www.example.com", "/en/"), uf.Rule("block", "net", "/es/")]


def test_rules_and_parts(spark):
    cases = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "example.com/en/": ("", "", None, "allow"),
        "http://EXAMPLE.com/en/x?q#f": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://m.example.com/en": ("m.example.com", "/en", "com/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://net/es/://y": ("net", "/es/://y", "net/es/", "block"), "http://com?a/": ("com", "", None, "allow"),
        "http://h.É.org#/p": ("h.É.org", "", None, "allow"), "://": ("", "", None, "allow")}
    rows = list(enumerate(cases))
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string")
    got = uf.url_verdicts(pages, RULES, spark.createDataFrame([], "url string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == \
        {i: cases[u] for i, u in rows}


def test_classifier_learns(spark):
    names = ["garden", "school", "museum", "river", "market", "letter"]
    urls = [(f"http://{name}{i}.org/{p}", v) for i in range(60) for name in names
            for p, v in (("casino-bonus", "block"), ("news-today", "allow"))]
    train, held = urls[:400], urls[400:]
    pages = spark.createDataFrame(list(enumerate(u for u, _ in held)), "page_id long, url string")
    got = uf.url_verdicts(pages, [], spark.createDataFrame(train, "url string, verdict string")).collect()
    assert sum(r.verdict == held[r.page_id][1] for r in got) >= 0.98 * len(held)
