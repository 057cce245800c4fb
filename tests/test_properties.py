"""Property tests: capping bounds, as-of picks against brute force."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.factories import T0, definitions, events, hours_of, planned
from wattscore.config import RunWindow
from wattscore.functions.numeric import cap_at
from wattscore.operators.analytics import meter_plan_as_of
from wattscore.operators.availability import availability_as_of

WINDOW = RunWindow("2024-01-10 00:00:00", "2024-01-10 23:00:00", None)
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(values, values), min_size=1, max_size=20))
def test_cap_never_exceeds_limit(spark, rows):
    df = spark.createDataFrame([(i, f, lim) for i, (f, lim) in enumerate(rows)], "i int, f double, lim double")
    out = df.select("i", "f", "lim", cap_at("f", "lim").alias("c")).collect()
    for r in out:
        if r["f"] is None:
            assert r["c"] is None
        elif r["lim"] is not None and r["lim"] == r["lim"]:
            assert r["c"] == r["lim"] or r["c"] <= r["lim"]


revision = st.tuples(
    st.integers(0, 23), st.integers(1, 6),            # valid from hour, length in hours
    st.one_of(st.none(), st.sampled_from([0.0, 25.0, 50.0, 100.0])),
    st.integers(-48 * 3600, 24 * 3600),                 # modified, seconds from the day start
    st.integers(0, 999_999),                            # sub-second part
)


def _brute_force_day_ahead(revs, cutoff):
    """Latest revision (second, then id) visible at the cutoff, per hour."""
    out = {}
    for h in range(24):
        at = T0 + timedelta(hours=h)
        best = None
        for eid, (vf, vt, value, mod) in enumerate(revs):
            if vf <= at <= vt and int(mod.timestamp()) <= int(cutoff.timestamp()):
                key = (int(mod.timestamp()), eid)
                if best is None or key > best[0]:
                    best = (key, value)
        if best is not None:
            out[h] = best[1]
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(revision, min_size=1, max_size=8))
def test_as_of_matches_brute_force(spark, rows):
    revs = []
    for start, length, value, mod_s, mod_us in rows:
        vf = T0 + timedelta(hours=start)
        revs.append((vf, vf + timedelta(hours=length), value,
                     T0 + timedelta(seconds=mod_s, microseconds=mod_us)))
    ev = events(spark, [(eid, 50, value, vf, vt, None, None, None, mod)
                        for eid, (vf, vt, value, mod) in enumerate(revs)])
    docs = planned(spark, [(1, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [100.0]))])
    defs = definitions(spark, [(50, 5, 11)])
    got = {r["ts"].hour: r["value"] for r in availability_as_of(docs, ev, defs, "da", 1, WINDOW).collect()}
    # With lat = offset = 0 and 60-minute slots, band 1 keeps labels 0..23, i.e. hours 0..22 and 23.
    want = _brute_force_day_ahead(revs, T0 - timedelta(hours=24))
    assert got == want
    plan = {r["ts"].hour: r["value"] for r in
            meter_plan_as_of(ev, defs, datetime(9999, 1, 1), WINDOW).collect()}
    latest = {}
    for h in range(24):
        at = T0 + timedelta(hours=h)
        cands = [(mod, eid, value) for eid, (vf, vt, value, mod) in enumerate(revs) if vf <= at <= vt]
        if cands:
            latest[h] = max(cands)[2]
    assert plan == latest
