import random
from collections import Counter

from tabforge.llm import url_filter
from tabforge.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("", "/", "block"), (None, None, "block"), ("org", None, "block"), ("org", None, "allow")]


def judged(url):
    """Every rule tried on the URL."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + (p or "")), len(h), h.lower() + (p or ""), v) for h, p, v in RULES if h and ("." + host).endswith("." + h.lower()) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_those_of_trying_every_rule(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_RULE", 1)  # most lookups pass the filter, and the join must decide
    rnd = random.Random(2)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "b.net", "net", "x.org", "", "com.", "a..com", "É.com"]
    ends = ["/en/1", "/en", "/es/?a://b/en/", "/", "", "?q=/en/", "#/es/", "/en/" + "x" * 5000, "/fr\n/en/"]
    urls = [f"{rnd.choice(['http', ''])}://{rnd.choice(hosts)}{rnd.choice(ends)}" for _ in range(150)] + [None, "", "example.com/en/", "http:/x.org"]
    pages = spark.createDataFrame([(n // 2, url, "x") for n, url in enumerate(urls + urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = Counter((n // 2, *judged(url)) for n, url in enumerate(urls + urls))
    assert Counter(map(tuple, judge_urls(pages, rules).collect())) == want
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
