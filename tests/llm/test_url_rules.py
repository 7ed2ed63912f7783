from curato.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("bad.net", "", "block"),
         ("twice.net", "/", "allow"), ("twice.net", "/", "block"), (None, "/", "block"), ("", "/", "block")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, key int")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = judge_urls(pages, listed).collect()
    assert len(rows) == len(urls)
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["page_id"])]


def test_longest_rule_wins_for_host_and_subdomains(spark):
    assert judged(spark, [
        "http://a.EXAMPLE.org/es/x?q=/fr/", "https://example.org/en/17#top", "http://notexample.org/es/", "http://x.com/de/",
        "http://x.com/DE/", "http://org", "http://bad.net", "//bad.net/", None, "", "x://twice.net/a", "http://"
    ]) == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/17", "example.org/en/1", "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("x.com", "/DE/", None, "allow"),
        ("org", "", None, "allow"), ("bad.net", "", "bad.net", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("twice.net", "/a", "twice.net/", "block"), ("", "", None, "allow")]


def test_long_list_equals_brute_force(spark):
    rules = [(f"s{i}.h{i % 7}.com", "/" + "p" * (i % 5), "block") for i in range(300)]
    urls = [f"https://www.s{i}.h{i % 7}.com/{'p' * (i % 6)}/end" for i in range(0, 600, 2)]
    for url, (host, path, rule, verdict) in zip(urls, judged(spark, urls, rules)):
        fitting = [h + p for h, p, _ in rules if host.endswith("." + h) and path.startswith(p)]
        assert (rule, verdict) == ((max(fitting, key=len), "block") if fitting else (None, "allow")), url


def test_no_rules_or_pages(spark):
    assert judged(spark, ["http://a.b/c"], RULES[-2:]) == [("a.b", "/c", None, "allow")]
    assert judged(spark, []) == []
