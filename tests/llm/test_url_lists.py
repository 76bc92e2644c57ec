"""Block lists as of the fetch time, against a search through all changes; addresses are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from reelhouse.llm import url_lists

CAPTURES = "capture_id string, url string, fetched_at timestamp, part string, lists int"
CHANGES = "list_name string, entry string, action string, changed_at timestamp, period int"


def _lists(spark, captures, changes):
    table = url_lists.judged_captures(
        spark.createDataFrame([(*c, "x", 1) for c in captures], CAPTURES),
        spark.createDataFrame([(*c, 1) for c in changes], CHANGES))
    assert table.columns == ["capture_id", "url", "fetched_at", "lists", "keep"]
    rows = table.collect()
    assert all(r.keep == (not r.lists) for r in rows)
    return {r.capture_id: r.lists for r in rows}


def test_entries_cover_subdomains_and_longer_paths(spark):
    day = datetime(2025, 2, 1)
    changes = [("a", "Bad.example.", "add", day), ("b", "Site.example/Ads/", "add", day), (None, "site.example", "add", day),
               ("c", "/ads", "add", day), ("d", None, "add", day)]
    urls = {"http://bad.example": ["a"], "//X.BAD.example.:80/y": ["a"], "http://notbad.example": [], None: [], "bad.example": [],
            "http://me@site.example/Ads?q=/": ["b"], "http://site.example/Ads/x#/": ["b"], "http://site.example/Adsx": [],
            "http://site.example/ads": [], "http://site.example?/Ads": [], "http://bad.example@site.example/": [], "": []}
    got = _lists(spark, [(str(i), u, day) for i, u in enumerate(urls)], changes)
    assert got == {str(i): lists for i, lists in enumerate(urls.values())}


def test_the_latest_change_before_the_fetch_counts(spark):
    rnd = random.Random(1)
    at = lambda: datetime(2025, 1, 1) + timedelta(days=rnd.randrange(200))
    entries = ["bad.example", "Bad.example", "a.bad.example.", "bad.example/x", "bad.example/x/"]
    changes = [(rnd.choice("pq"), rnd.choice(entries), rnd.choice(["add", "remove"]), at()) for _ in range(120)]
    captures = [(str(i), "http://a.bad.example/x/y" if i % 2 else "http://bad.example/x", at()) for i in range(80)]
    got = _lists(spark, captures * 2, changes)
    clean = lambda e: e.lower().rstrip("/").replace("example.", "example")
    for i, url, fetched in captures:
        state = {}
        for name, entry, action, changed in sorted(changes, key=lambda c: (c[3], c[2] == "add")):
            if changed <= fetched:
                state[name, clean(entry)] = action == "add"
        covers = {"bad.example", "bad.example/x"} | ({"a.bad.example"} if "a.bad" in url else set())
        assert got[i] == sorted({name for (name, entry), on in state.items() if on and entry in covers})


def test_empty_tables(spark):
    day = datetime(2025, 2, 1)
    assert _lists(spark, [("1", "http://bad.example", day)], []) == {"1": []}
    assert _lists(spark, [], [("a", "bad.example", "add", day)]) == {}


def test_questions_that_many_captures_ask_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(url_lists, "ROWS_PER_TASK", 3)
    day = datetime(2025, 2, 1)
    changes = [("a", "busy.example", "add", day), ("b", "example", "add", day), ("c", "busy.example/x", "add", day)]
    captures = [(str(i), f"http://{'busy' if i % 3 else 'quiet'}.example/{'x' if i % 2 else 'y'}", day) for i in range(60)]
    got = _lists(spark, captures, changes)
    assert got == {i: sorted(["b"] + ["a"] * ("busy" in url) + ["c"] * ("busy" in url and url.endswith("x")))
                   for i, url, _ in captures}
