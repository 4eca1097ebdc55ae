"""Approximate queries against exact brute-force answers on the same tables."""

from __future__ import annotations

import bisect

from recordmill import jobs
from recordmill.plans import products as P
from recordmill.sources.changelog import parse_change_log


def test_quantiles_are_input_values_within_rank_bounds(spark, data_root):
    d = f"{data_root}/sf0.001"
    durations = sorted(r[0] for r in jobs.load_tracks(spark, d).select("duration_ms").collect())
    n = len(durations)
    row = jobs.approx_track_duration_quantiles(spark, d).first()
    for q, v in ((0.5, row.p50_duration_ms), (0.9, row.p90_duration_ms)):
        assert v in durations
        lo, hi = bisect.bisect_left(durations, v) + 1, bisect.bisect_right(durations, v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_artists_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.001"
    exact = jobs.load_tracks(spark, d).select("artist").distinct().count()
    estimate = jobs.approx_distinct_artists(spark, d).first().distinct_artists
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_change_targets_cover_every_heavy_name(spark, data_root):
    log = jobs.read_table(spark, f"{data_root}/sf0.001", "product_changes")
    changes = parse_change_log(log)
    n = changes.count()
    exact = {r.name: r["count"] for r in changes.groupBy("name").count().collect()}
    got = {r.name: r.est_count for r in P.approx_heavy_change_targets(log).collect()}
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got
        if count < 0.009 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n
