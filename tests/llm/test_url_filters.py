"""URL lists by date; hosts and entries are made up for the test."""

import random

from cohortlens.llm.url_filters import judge_captures, listed_intervals

ENTRIES = [
    ("ads", "Bad.example", "add", "2020-01-01"),
    ("ads", "bad.example", "add", "2020-02-01"),
    ("ads", "bad.example", "remove", "2021-01-01"),
    ("ads", "bad.example", "add", "2022-01-01"),
    ("spam", "good.example/offers/", "add", "2020-01-01"),
    ("spam", "tie.example", "add", "2020-01-01"),
    ("spam", "tie.example", "remove", "2020-01-01"),
    (None, "good.example", "add", "2020-01-01"),
    ("spam", "good.example", "rename", "2020-01-01"),
]
CAPTURES = [
    ("https://www.BAD.example:443/a?b", "2020-06-01", ["ads"]),
    ("https://bad.example", "2019-12-31", []),
    ("http://bad.example/", "2020-01-01", ["ads"]),
    ("http://bad.example/", "2021-01-01", []),
    ("http://u@bad.example/", "2023-01-01", ["ads"]),
    ("http://notbad.example/", "2023-01-01", []),
    ("http://good.example/offers/1", "2023-01-01", ["spam"]),
    ("http://good.example/offersite", "2023-01-01", []),
    ("http://tie.example/", "2023-01-01", []),
    (None, "2023-01-01", []),
    ("http://bad.example/", None, []),
    ("", "2023-01-01", []),
]


def test_captures_meet_the_entries_of_their_time(spark):
    captures = spark.createDataFrame([(i, url, at) for i, (url, at, _) in enumerate(CAPTURES)], "page_id long, url string, at string")
    captures = captures.selectExpr("page_id", "url", "cast(at as timestamp) as fetched_at")
    entries = spark.createDataFrame(ENTRIES, "list_name string, pattern string, action string, at string")
    entries = entries.selectExpr("list_name", "pattern", "action", "cast(at as timestamp) as dated_at")
    got = {r.page_id: r.lists for r in judge_captures(captures.union(captures), entries).collect()}
    assert got == {i: lists for i, (_, _, lists) in enumerate(CAPTURES)}
    assert judge_captures(captures, entries.limit(0)).filter("listed").count() == 0


def covered(url, at, interval):
    host, _, rest = url.removeprefix("http://").partition("/")
    below = "/" + rest if "/" in url.removeprefix("http://") else ""
    on_site = host == interval.domain or host.endswith("." + interval.domain)
    in_path = not interval.path or below == interval.path or below.startswith(interval.path + "/")
    return on_site and in_path and interval.listed_from <= at and (interval.listed_until is None or at < interval.listed_until)


def test_common_domains_match_a_plain_loop(spark):
    draw = random.Random(3)
    hosts = ["a.example", "b.example", "x.a.example", "c.test", "example", "y.x.a.example"]
    paths = ["", "/", "/p", "/p/q", "/p/q/r", "/pq", "/s/", "/p//q"]
    day = lambda: f"2020-01-{draw.randint(1, 28):02d}"
    entries = [(draw.choice("rst"), draw.choice(hosts) + draw.choice(paths), draw.choice(["add", "remove"]), day()) for _ in range(60)]
    captures = [(i, f"http://{draw.choice(hosts)}{draw.choice(paths)}", day()) for i in range(400)]
    entries = spark.createDataFrame(entries, "list_name string, pattern string, action string, at string")
    entries = entries.selectExpr("list_name", "pattern", "action", "cast(at as timestamp) as dated_at")
    captures = spark.createDataFrame(captures, "page_id long, url string, at string").selectExpr("page_id", "url", "cast(at as timestamp) as fetched_at")
    intervals = listed_intervals(entries).collect()
    got = judge_captures(captures, entries).collect()
    assert len(got) == 400 and any(r.listed for r in got)
    for r in got:
        assert r.lists == sorted({i.list_name for i in intervals if covered(r.url, r.fetched_at, i)})


def test_no_captures(spark):
    captures = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("ads", "a.example", "add")], "list_name string, pattern string, action string")
    assert judge_captures(captures, entries.selectExpr("*", "timestamp'2020-01-01' dated_at")).count() == 0
