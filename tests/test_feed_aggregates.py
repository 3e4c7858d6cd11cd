from collections import defaultdict
from xml.etree import ElementTree

import pytest

from newsflow.catalog import read_table
from newsflow.plans import feeds as jobs


def is_feed(body: str | None) -> bool:
    try:
        root = ElementTree.fromstring((body or "").removeprefix("\ufeff").encode())
    except ElementTree.ParseError:
        return False
    return root.tag in ("rss", "{http://www.w3.org/2005/Atom}feed")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_aggregates_follow_entries(spark, request, which):
    base = request.getfixturevalue(which)
    docs = {r.fetch_id: r for r in read_table(spark, base, "feed_docs").collect()}
    entries = jobs._entries(spark, base).collect()
    broken = {r.fetch_id for r in jobs.broken_feed_docs(spark, base).collect()}

    # distinct_feed_articles: latest fetch, then greatest fetch id, then first position.
    by_id = defaultdict(list)
    for e in entries:
        by_id[e.id].append(e)
    got = {r.id: r for r in jobs.distinct_feed_articles(spark, base).collect()}
    assert got.keys() == by_id.keys()
    for i, rows in by_id.items():
        best = max(rows, key=lambda e: (e.fetched_at, e.fetch_id, -e.entry_pos))
        r = got[i]
        assert (r.title, r.summary, r.published_time, r.polls) == (best.title, best.summary, best.published_time, len(rows))
        assert r.first_seen_at == min(e.fetched_at for e in rows)

    # feed_health: every registered feed, counts from fetches and entries.
    health = {r.feed_id: r for r in jobs.feed_health(spark, base).collect()}
    registry = read_table(spark, base, "feed_registry").collect()
    assert set(health) == {r.feed_id for r in registry}
    for feed_id, r in health.items():
        fetches = [d for d in docs.values() if d.feed_id == feed_id]
        assert r.fetches == len(fetches)
        assert r.failed == sum(1 for d in fetches if d.fetch_id in broken)
        assert r.entries == sum(1 for e in entries if e.feed_id == feed_id)
        assert r.distinct_ids == len({e.id for e in entries if e.feed_id == feed_id})
        oks = [d.fetched_at for d in fetches if is_feed(d.body)]
        assert (r.ok, r.last_ok_at) == (len(oks), max(oks, default=None))

    # feed_times: one row per distinct raw date.
    times = {r.raw: r.n for r in jobs.feed_times(spark, base).collect()}
    counts = defaultdict(int)
    for e in entries:
        if e.published is not None:
            counts[e.published] += 1
    assert times == dict(counts)


def test_entry_latency_counts(spark, sf01):
    from datetime import datetime
    arts = jobs.distinct_feed_articles(spark, sf01).collect()
    lags = defaultdict(list)
    for a in arts:
        if a.published_time is None:
            continue
        stated = datetime.strptime(a.published_time, "%Y%m%d%H%M%S")
        lags[a.source].append((a.first_seen_at.replace(microsecond=0) - stated).total_seconds() / 60.0)
    got = {r.source: r for r in jobs.feed_entry_latency(spark, sf01).collect()}
    assert set(got) == set(lags)
    for src, values in lags.items():
        r = got[src]
        assert r.entries == len(values)
        assert r.ahead_share == pytest.approx(sum(v < 0 for v in values) / len(values))
        assert min(values) <= r.median_lag_minutes <= max(values)
