from hirelake.llm import url_filter

URLS = {
    None: ("", "", None), "": ("", "", None), "example.net/en/": ("", "", None),
    "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"), "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "https://net": ("net", "", None), "https://net/": ("net", "/", "net/"), "x://notexample.com/de/": ("notexample.com", "/de/", None),
    "x://b.example.com/de/#a": ("b.example.com", "/de/", "example.com/de/"), "x://q.org/fr/http://z.net/": ("q.org", "/fr/http://z.net/", "org/fr/"),
    "http://a.org?u=http://b.net/": ("a.org", "", None), "http://é\nb.net/a\nb#c": ("é\nb.net", "/a\nb", "net/"),
}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS)] + [(0, None, None)], "page_id long, url string, good boolean")
    rows = url_filter.judge_urls(pages).collect()
    verdicts = {rule: verdict for verdict, rule in url_filter.RULES} | {None: "allow"}
    want = sorted((i, *parts, verdicts[parts[2]]) for i, parts in [*enumerate(URLS.values()), (0, ("", "", None))])
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_of_mostly_bad_pages_are_rejected(spark):
    rows = [(f"http://site.test/{'spam' if i % 4 == 0 else 'news'}/{i}", i % 4 != 0 if i % 2 == 0 else None) for i in range(400)]
    rows += [(f"http://blog.test/post/{chr(97 + i % 26)}{chr(97 + i // 26)}x", True) for i in range(200)]
    held_out = [("http://site.test/spam/x9", None), ("http://site.test/news/77777", None), ("http://blog.test/post/unseen", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + held_out)], "page_id long, url string, good boolean")
    judged = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [judged[600 + i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert {judged[i].template for i in range(400, 603) if i not in (600, 601)} == {"/post/*"}
    assert "Python" not in url_filter.judge_urls(pages)._jdf.queryExecution().toString()
