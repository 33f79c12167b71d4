import re

from pricetrail.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en", "block"), ("com", "/x/", "block")]


def by_hand(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url_gets_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://", "http://net", "http://NET/", "https://a.b.net/q?x=://y/", "x://internet/", "http://Example.net/en/1#f",
            "http://a.example.net/en/1", "http://a.example.net/english", "http://b.com/x/", "http://b.com/x", "http://com/x/y", "http://É.net/a\nb"]
    urls += [f"https://h{i}.example.{t}/{p}/{i}" for i in range(300) for t in ("net", "com", "org") for p in ("en", "x")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == {i: by_hand(u) for i, u in enumerate(urls)}


def test_many_rules_leave_no_false_positive(spark):
    rules = spark.range(3000).selectExpr("concat('h', id * 7, '.org') as host", "'/' as path", "'block' as action")
    pages = spark.range(20000).selectExpr("id as page_id", "concat('http://h', id, '.org/') as url")
    blocked = judge_urls(pages, rules).where("verdict = 'block'").select("page_id").collect()
    assert sorted(r["page_id"] for r in blocked) == [i for i in range(20000) if i % 7 == 0]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, action string")
    assert judge_urls(pages, rules).first()["verdict"] == "allow"
    some = spark.createDataFrame(RULES, "host string, path string, action string")
    assert judge_urls(pages.limit(0), some).count() == 0
