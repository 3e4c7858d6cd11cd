import re

from newsflow.llm.url_reputation import ALLOW, BLOCK, RULES, judge_urls, registered_domain

URLS = ["http://Example.ORG/es/1?x", "https://a.example.org/en/12#y", "https://example.org/en/2", "ftp://example.org",
        "http://x.com/fr/a", "http://notcom/fr/", "http://x.com/de/?q=/fr/", "http://x.com?/fr/", "http://x.com/FR/", None, "",
        "no scheme/de/", "http://", "http:///de/", "http://y.net/a b\nc", "http://badorg/es/", "http://u://v.com/fr/", "HTTP://É.COM/fr/"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    for r in judge_urls(pages, RULES).collect():
        assert (r.host, r.path, r.rule) == plain(URLS[r.page_id])
        assert r.rule is None or r.verdict == RULES[r.rule]


def test_reputation_blocks_hosts_that_are_surely_bad(spark):
    rules = {"example/good/": ALLOW, "example/bad/": BLOCK}
    urls = []
    for host, good, bad in (("a.spam.example", 0, 40), ("b.spam.example", 2, 60), ("new.spam.example", 0, 0),
                            ("a.fine.example", 50, 1), ("b.fine.example", 30, 0), ("once.fine.example", 0, 1),
                            *((f"h{i}.example", 9, 1) for i in range(20))):
        urls += [f"http://{host}/good/"] * good + [f"http://{host}/bad/"] * bad + [f"http://{host}/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = {r.host: r for r in judge_urls(pages, rules).where("rule is null").collect()}
    assert judged["a.spam.example"].verdict == judged["b.spam.example"].verdict == BLOCK
    assert judged["a.fine.example"].verdict == judged["once.fine.example"].verdict == ALLOW
    # a host without outcomes takes after its domain
    assert judged["new.spam.example"].good_share < judged["h1.example"].good_share
    assert judged["once.fine.example"].good_share > judged["a.spam.example"].good_share
    assert all(0 < r.good_share < r.upper_bound <= 1 for r in judged.values())


def test_registered_domains(spark):
    hosts = {"a.b.example.com:80": "example.com", "news.shop.co.uk": "shop.co.uk", "com": "com", "": "", "x.org": "x.org"}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: r[1] for r in rows.select("host", registered_domain(rows.host)).collect()} == hosts


def test_empty_and_unlabelled_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, None)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, RULES).collect()] == [ALLOW] * 3
    assert judge_urls(pages.limit(0), RULES).count() == 0
    clashing = pages.selectExpr("*", "1 as host", "2 as rule", "3 as mean", "4 as good")
    assert judge_urls(clashing, RULES).count() == 3
