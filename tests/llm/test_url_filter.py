import itertools

from postalytics.llm.url_filter import RuleTrie, judge_urls, split_url

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/e", "allow"), ("org", "", "block"), ("a.org", "/x/y", "allow"),
]


def by_definition(host, path):
    fits = [
        (len(h.split(".")), len(p), h + p, v)
        for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[2:] if fits else (None, None)


def test_longest_match_agrees_with_scanning_all_rules():
    trie = RuleTrie(RULES)
    hosts = ["com", "example.com", "www.example.com", "v.www.example.com", "notexample.com", "b.net", "net", "org", "a.org", "b.a.org", "", "com.", "x"]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/es/", "/es", "/e", "/x/y", "/x/yz/w", "/x/", "//", "/en//"]
    for host, path in itertools.product(hosts, paths):
        assert trie.find(host, path) == by_definition(host, path), (host, path)


def test_splitting():
    assert split_url("HTTP://Www.Éx.COM/En/?q=/a#b") == ("www.Éx.com", "/En/")
    assert split_url("http://a.com?x/y") == ("a.com", "")
    assert split_url("http://a.com#x/y") == ("a.com", "")
    assert split_url("a.com/en/") == ("", "") == split_url(None)
    assert split_url("x://y://z/") == ("y:", "//z/")


def test_rows_with_nulls_and_clashing_columns(spark):
    rows = [(1, "http://example.com/en/a", "x"), (None, None, None), (3, "http://nl/", None), (3, "", None)]
    out = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "example.com", "/en/a", "example.com/en/", "block"), (None, "", "", None, "allow"), (3, "nl", "/", None, "allow"), (3, "", "", None, "allow")],
        key=str,
    )
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
