from revlake.llm.url_filter import judge

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_and_learnt_verdicts(spark):
    cases = {
        "HTTPS://WWW.Example.COM/en/A?x=/y": ("www.example.com", "/en/A", "www.example.com/en/", "allow"),
        "http://b.example.com/en/": ("b.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com#/b://c": ("a.com", "", None, "allow"),
        "x://y.net/es/1?q#f": ("y.net", "/es/1", "net/es/", "block"),
        "no scheme.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://pills.shop.org/es/9": ("pills.shop.org", "/es/9", None, "block"),
    }
    known = [f"http://pills{i % 3}.pills.net/es/{i}" for i in range(30)] + [f"http://news.com/de/{i}" for i in range(30)]
    rows = [(i, url, "x", "y") for i, url in enumerate([*cases, *known])]
    pages = spark.createDataFrame(rows * 2 + [(None, "http://a.com/", "x", "y")], "page_id long, url string, words string, host string")
    got = judge(pages, RULES).collect()
    assert len(got) == 2 * len(rows) + 1
    for row in got:
        if row.page_id is not None and row.page_id < len(cases):
            assert (row.host, row.path, row.rule, row.verdict) == cases[rows[row.page_id][1]]


def test_empty_and_undecided_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert [r.verdict for r in judge(pages, RULES).collect()] == ["allow"]
    assert judge(pages.limit(0), RULES).count() == 0
