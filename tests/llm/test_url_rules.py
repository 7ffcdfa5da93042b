import pytest
from pyspark.sql import functions as F

from tonelab.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Made-up URLs with odd hosts and paths.
URLS = [None, "", "no scheme.net/en/", "http://a.net", "http://a.net/", "http://example.net/en/1", "https://x.EXAMPLE.net/en/",
        "http://badexample.net/en/1", "http://x.example.net/EN/1", "http://x.example.com/de/a?b#c", "http://example.com/de",
        "http://org/fr/", "http://a.b.c.org/fr/x/y/z", "http://a.org?/fr/", "http://a.net#/", "ftp://u://net/x", "http://net./",
        "http://a.net/x\ny", "http://" + "a." * 5000 + "net/" + "b/" * 5000, "http://a.org/fr/1", "http://a.org/fr/1", "://", "http:///en/"]


def _parts(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    tail = rest[cut:]
    path = tail[:min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]), path


def _expected(url, rules, default="allow"):
    host, path = _parts(url)
    fits = [(-len(h + p), -len(h), v != "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, min(fits)[3], min(fits)[4]) if fits else (host, path, None, default)


def _judged(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("x"))
    found = url_rules.judge_urls(pages.withColumn("host", F.lit(0)).repartition(3), spark.createDataFrame(rules, url_rules.RULE_SCHEMA))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    return [tuple(r)[1:] for r in sorted(found.collect())]


@pytest.mark.parametrize("prefix_bits", [8, 32])
def test_verdicts_match_a_scan_of_all_rules(spark, monkeypatch, prefix_bits):
    monkeypatch.setattr(url_rules, "PREFIX_BITS", prefix_bits)
    more = RULES + [("a.net", "", "allow"), ("org", "/fr/x", "block"), ("org", "/fr/x", "allow"), ("b.c.org", "/fr/", "block"),
                    ("", "", "block"), ("Net.", "/", "allow")]
    for rules in (RULES, more):
        lower = [(h.lower(), p, v) for h, p, v in rules]
        assert _judged(spark, URLS, rules) == [_expected(u, lower) for u in URLS]


def test_without_rules_or_pages(spark):
    assert _judged(spark, URLS[:6], []) == [(*_parts(u), None, "allow") for u in URLS[:6]]
    assert _judged(spark, URLS[:6], [(None, "/", "block"), ("net", None, "block"), ("net", "/", None)]) == \
        [(*_parts(u), None, "allow") for u in URLS[:6]]
    assert _judged(spark, [], RULES) == []
