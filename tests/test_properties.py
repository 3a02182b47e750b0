"""Property tests: random small inputs against direct Python models.

All rows here are generated for the tests.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import patterns
from eventide.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _write(spark, tmp_path_factory, **tables) -> str:
    base = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def gate_model(readings, switches):
    out = []
    for rid, rts, temp, seq in readings:
        events = []
        for sid, dur, ts, _ in switches:
            if sid == rid and dur is not None:
                events += [(ts, 0, True), (ts + dur, 2, False)]
        before = [e for e in events if (e[0], e[1]) < (rts, 1)]
        if before and max(before, key=lambda e: (e[0], e[1]))[2]:
            out.append((seq, rid, rts, temp))
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
                          st.one_of(st.none(), st.integers(0, 10))), min_size=1, max_size=6),
       st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), min_size=1, max_size=12))
def test_control_gate_property(spark, tmp_path_factory, sw, rd):
    switches = [(i, d if d is None else d * 1000, t * 1000, n) for n, (i, t, d) in enumerate(sw)]
    readings = [(i, t * 1000, float(n), 100 + n) for n, (i, t) in enumerate(rd)]
    base = _write(spark, tmp_path_factory, sensor_switches=switches, sensor_readings=readings)
    got = Counter(tuple(r) for r in patterns.control_gate(spark, base).collect())
    assert got == Counter(gate_model(readings, switches))


def failures_model(logins):
    out = []
    for user in {r[0] for r in logins}:
        rows = sorted((r for r in logins if r[0] == user), key=lambda r: (r[3], r[4]))
        for a, b, c in zip(rows, rows[1:], rows[2:]):
            if a[2] == b[2] == c[2] == "fail" and c[3] - a[3] < 10_000:
                out.append((user, a[4], a[3], c[3], a[1], b[1], c[1]))
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["fail", "fail", "success", "FAIL"]),
                          st.integers(0, 30)), min_size=1, max_size=14))
def test_consecutive_failures_property(spark, tmp_path_factory, ev):
    logins = [(u, f"198.51.100.{n}", k, t * 1000, n) for n, (u, k, t) in enumerate(ev)]
    base = _write(spark, tmp_path_factory, login_events=logins)
    got = Counter(tuple(r) for r in patterns.consecutive_failures(spark, base).collect())
    assert got == Counter(failures_model(logins))


def order_pattern_model(orders):
    out = []
    for oid in {r[0] for r in orders}:
        rows = sorted((r for r in orders if r[0] == oid), key=lambda r: (r[2], r[3]))
        for i, c in enumerate(rows):
            if c[1] != "create":
                continue
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            if nxt is not None and nxt[2] - c[2] < 5000:
                if nxt[1] == "pay":
                    out.append((oid, c[3], "paid", nxt[2]))
            else:
                out.append((oid, c[3], "timeout", c[2] + 5000))
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.sampled_from(["create", "pay", "cancel"]),
                          st.integers(0, 20)), min_size=1, max_size=12))
def test_order_pattern_property(spark, tmp_path_factory, ev):
    orders = [(o, k, t * 1000, n) for n, (o, k, t) in enumerate(ev)]
    base = _write(spark, tmp_path_factory, order_events=orders)
    got = Counter(tuple(r) for r in patterns.order_timeout_pattern(spark, base).collect())
    assert got == Counter(order_pattern_model(orders))
