import os
import random
import re

import duckdb
import pytest

from callqa.llm import queries, url_filter
from callqa.llm.reference_sql import URL_VERDICTS
from callqa.llm.url_filter import judge_urls


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_verdicts_match_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{root}/pages.parquet')")
    found = queries.filter_pages(spark, root)
    expected = con.execute(URL_VERDICTS).fetchall()
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def _expected(url, rules):
    match = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = []
    for entry, verdict in rules:
        name, slash, rest = entry.partition("/")
        name, rest = name.lower(), slash + rest
        if name and slash and verdict and (host == name or host.endswith("." + name)) and (path.startswith(rest) if rest.endswith("/") else path == rest):
            fits.append((len(name + rest), len(name), name + rest, verdict))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("largest", [1 << 20, 2])
def test_long_list_equals_plain_search(spark, monkeypatch, largest):
    """Also with a filter so small that most URLs pass it by chance."""
    monkeypatch.setattr(url_filter, "LARGEST_FILTER", largest)
    draw = random.Random(largest)
    host = lambda: ".".join(draw.choice(["a", "b", "c", "shop", "é"]) for _ in range(draw.randint(1, 4)))
    path = lambda: "".join("/" + draw.choice(["x", "y", "Z", ""]) for _ in range(draw.randint(0, 4)))
    rules = {host() + path() + draw.choice(["/", "", "/"]): draw.choice(["allow", "block"]) for _ in range(600)}
    rules = [*rules.items(), ("/x/", "block"), ("b", "block"), ("", "block"), ("A.COM/", "block"), ("b.c/", None)]
    urls = [draw.choice(["http://", "HTTPS://", ""]) + host() + path() + draw.choice(["", "?a=/x/", "#://c/"]) for _ in range(800)]
    urls += [None, "", "://", "http://", "http:///x/", "x://A.com/", "x://a.com", "x://.a/", "x://a./", "x://a\nb/y/\n", "y://" + "a." * 500 + "b" + "/x" * 2000, *urls[:9]]
    table = spark.createDataFrame([(u, "own", i) for i, u in enumerate(urls)], "url string, rule string, entry int")
    found = {r["entry"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, spark.createDataFrame(rules, "entry string, verdict string")).collect()}
    assert found == {i: _expected(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    urls = spark.createDataFrame([("http://a.b/",)], "url string")
    rules = spark.createDataFrame([("b/", "block")], "entry string, verdict string")
    assert [r["verdict"] for r in judge_urls(urls, rules.limit(0)).collect()] == ["allow"]
    assert judge_urls(urls.limit(0), rules).count() == 0
