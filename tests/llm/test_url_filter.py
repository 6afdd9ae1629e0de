import pytest

from vigilant.llm.url_filter import judge

CASES = {
    None: ("", "", None), "no scheme": ("", "", None), "http://A.COM": ("a.com", "", None),
    "http://a.com/": ("a.com", "/", "com/"), "x://u.Example.com/en/1?q": ("u.example.com", "/en/1", "example.com/en/"),
    "http://www.example.com/en/#x": ("www.example.com", "/en/", "www.example.com/en/"),
    "http://b.net/es/": ("b.net", "/es/", "net/es/"), "http://b.net/fr/x": ("b.net", "/fr/x", "net/fr/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"), "a://b://c.com/": ("b:", "//c.com/", None),
}


def test_rules_and_parts(spark):
    pages = spark.createDataFrame(list(enumerate(CASES)), "page_id long, url string")
    got = {r.page_id: r for r in judge(pages).collect()}
    for k, want in enumerate(CASES.values()):
        assert (got[k].host, got[k].path, got[k].rule) == want
        assert got[k].verdict in ("allow", "block")
    assert got[3].verdict == "allow" and got[4].verdict == "block"


def test_model_tells_unruled_urls_apart(spark):
    # Made-up hosts: shops under blocked paths, libraries under allowed ones.
    urls = [f"http://cheapshop{k}.net/es/buy" for k in range(60)] + [f"http://library{k}.com/book" for k in range(60)]
    new = ["http://cheapshop7.org/buy", "http://library7.org/book"]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    got = {r.page_id: r for r in judge(pages).collect()}
    assert (got[120].verdict, got[121].verdict) == ("block", "allow")


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string")).collect() == []
