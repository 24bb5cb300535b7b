import duckdb
import pytest

from linkrank.llm.url_rules import PAGE_RULES, PAGE_VERDICTS_SQL, judge_urls, judged_pages

PAGES = "page_id long, url string, rule string, host int"
RULES = "host string, path string, verdict string"


def verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)], PAGES)
    found = judge_urls(pages, spark.createDataFrame(rules, RULES), **options).collect()
    assert len(found) == len(urls)
    return {r.page_id: r for r in found}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_equals_sql(spark, data_root, tables):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS FROM '{data_root}/{tables}/pages.parquet'")
    want = sorted(db.sql(PAGE_VERDICTS_SQL).fetchall(), key=repr)
    assert sorted(map(tuple, judged_pages(spark, f"{data_root}/{tables}").collect()), key=repr) == want


def test_longest_rule_wins_and_odd_urls(spark):
    urls = [
        "https://Example.COM/en/1", "https://www.example.com/en/", "https://m.www.example.com/en/x?y", "http://notexample.com/en/",
        "http://com/x", "http://example.com", "http://example.com?/en/", "http://a.net/fr/#x", "http://a.net/FR/", None, "", "example.com/en/",
        "http://example.org/x", "http://example.com/en/http://a.net/fr/", "https://exämple.com/en/\n1",
    ]
    found = verdicts(spark, urls, PAGE_RULES)
    assert [found[i].rule for i in range(len(urls))] == [
        "example.com/en/", "www.example.com/en/", "www.example.com/en/", "com/", "com/", None, None, "net/fr/", None, None, None, None, None, "example.com/en/", "com/",
    ]
    assert [found[i].verdict for i in (0, 1, 7, 9)] == ["block", "allow", "block", "allow"]
    assert (found[0].host, found[0].path) == ("example.com", "/en/1")
    assert (found[6].host, found[6].path, found[9].host, found[11].path) == ("example.com", "", "", "")


def test_patterns(spark):
    urls = ["http://shop.example/a/tag/b", "http://shop.example/tags/", "http://my-shop.example/", "http://x.example/a.b", "http://x.example/aXb", "http://x.example/cart"]
    rules = [("*", "/*/tag/", "block"), ("*shop.example", "", "block"), ("x.example", "/a.b", "block"), ("x.example", "/ca", "block"), ("x.example", "/ca", "allow"), (None, "/", "block"), ("x.example", None, None)]
    found = verdicts(spark, urls, rules, default="none")
    assert [found[i].rule for i in range(6)] == ["*shop.example", "*shop.example", "*shop.example", "x.example/a.b", None, "x.example/ca"]
    assert [found[i].verdict for i in (0, 4, 5)] == ["block", "none", "block"]


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(1, "http://a.com/", "", 1), (1, "http://a.com/", "", 1), (None, "http://a.com/", None, None), (2, None, None, None)]
    rules = spark.createDataFrame(PAGE_RULES, RULES)
    found = judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()
    assert sorted((str(r.page_id), r.rule) for r in found) == [("1", "com/"), ("1", "com/"), ("2", None), ("None", "com/")]
    assert judge_urls(spark.createDataFrame([], PAGES), rules).collect() == []
    assert [r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), rules.limit(0)).collect()] == ["allow"] * 4
