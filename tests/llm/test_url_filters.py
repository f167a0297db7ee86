from __future__ import annotations

from datetime import datetime

from epiweek.llm.url_filters import evaluate_captures, host_of


def day(n):
    return datetime(2024, 1, n)


def expected(host, at, entries):
    """The latest entry up to the fetch decides; a removal wins a tie."""
    found = set()
    for name, listed in {(e[0], e[1]) for e in entries if None not in e}:
        if host and at and (host == listed.lower() or host.endswith("." + listed.lower())):
            past = [(e[3], e[2] == "remove") for e in entries if e[:2] == (name, listed) and e[3] <= at]
            if past and not max(past)[1]:
                found.add(name)
    return sorted(found)


def test_entries_in_force_at_the_fetch_decide(spark, rng):
    hosts = ["a.com", "b.a.com", "c.b.a.com", "com", "xa.com", "d.org"]
    entries = [(rng.choice("xyz"), rng.choice(hosts), rng.choice(["add", "remove"]), day(rng.randint(1, 28))) for _ in range(120)]
    entries += entries[:10] + [(None, "a.com", "add", day(1)), ("x", "d.org", None, day(1)), ("x", None, "add", day(1))]
    captures = [(i, f"https://user@{rng.choice(hosts)}:80/p?q", day(rng.randint(1, 28)), "x") for i in range(200)]
    captures += [(900, None, day(3), "x"), (901, "no url", day(3), "x"), (902, "http://a.com/", None, "x"), (903, "http://A.com./", day(20), "x")]
    c = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, list string")
    e = spark.createDataFrame(entries, "list string, host string, action string, listed_at timestamp")
    rows = {r.page_id: r for r in evaluate_captures(c, e).collect()}
    assert len(rows) == len(captures)
    for page_id, _, at, _ in captures:
        assert rows[page_id].lists == expected(rows[page_id].host, at, entries), page_id
        assert rows[page_id].blocked == bool(rows[page_id].lists)
    assert evaluate_captures(c, e.limit(0)).where("blocked").count() == 0
    assert evaluate_captures(c.limit(0), e).count() == 0


def test_hosts(spark):
    urls = ["HTTP://Ex.com", "https://u:p@h.org:8/x", "ftp://a/b", "/relative", "", None, "http:///x", "http://t.co?x=//y.z/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(host_of(df.url)).collect()] == ["ex.com", "h.org", "a", None, None, None, None, "t.co"]
