import random

import pytest

from lakeforge.llm.queries import PAGE_VERDICTS_SQL, page_verdicts
from lakeforge.llm.url_rules import url_verdicts
from tests.support import assert_same, duck

RULES = "host string, path string, verdict string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(page_verdicts(spark, path), duck(path), PAGE_VERDICTS_SQL)


def test_nested_rules_against_a_scan(spark):
    rng = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "aa.com", "com.a", "x", ".x", "a..com", "q.b.a.com"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/a/b/c", "/é"]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(30)}
    urls = [f"HTTP://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '/b', '?a/b', '#x'])}" for _ in range(400)]
    urls += [None, "", "no scheme.com/a", "http://", "://x", "http://a.com:80/a", "a://b.a.com/a/b://x"] + ["http://a.com/a"] * 200
    pages = spark.createDataFrame([(rng.choice([None, i, 1]), u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = [(h, p, v) for (h, p), v in rules.items()] + [(None, "/", "block"), ("", "/", "block"), ("x", None, "allow"), ("x", "", "block")]
    rules["x", ""] = "block"
    found = url_verdicts(pages, spark.createDataFrame(table, RULES), default="none").collect()

    def expected(url):
        rest = (url or "").partition("://")[2]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("#")[0].partition("?")[0]
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "none")))

    assert sorted(map(repr, ((r["page_id"], *tuple(r)[1:]) for r in found))) == sorted(
        repr((p["page_id"], *expected(p["url"]))) for p in pages.collect())
    assert {r["verdict"] for r in found} == {"allow", "block", "none"}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in url_verdicts(pages, none).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_verdicts(pages.limit(0), none).count() == 0
