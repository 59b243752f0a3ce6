import re

from pyspark.sql import functions as F

from fleetlens.llm import url_rules

ODD = [None, "", "no scheme", "http://", "HTTP://EXAMPLE.Net/en/x?y#z", "x://net", "x://net/", "x://a.net?q=/en/", "x://a..org/fr/", "ftp://fr.org/fr/a://b",
       "x://notexample.net/en/", "x://example.com/de", "x://www.example.com/de/\n?", "x://ÄX.org/fr/é", "x://a\n.org/fr/"]


def plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h), len(p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_every_url_gets_the_longest_fitting_rule(spark, small):
    urls = ODD + [r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()] + ["https://big.example.net/en/1"] * 300
    rules = [*url_rules.RULES, ("allow", "example.com", "/de/1"), ("block", "m.example.net", "/"), ("block", "big.example.net", "/en/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"host": F.lit(1), "range": F.lit(2)})
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}
    assert found == {i: plain(url, rules) for i, url in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), table).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
