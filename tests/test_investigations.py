"""Linked accounts, past periods, flag history, networks, latency shifts and feed keys against plain searches.

All events and addresses are made up for the tests.
"""

from __future__ import annotations

import ipaddress
import json
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from riskledger import jobs
from riskledger.operators import activity_periods, feed_schema, flag_history, latency_shifts, linked_accounts, networks
from tests.helpers import rows_of

DAY_MS = 86_400_000
START = 1793491200000  # 2026-11-01 00:00 UTC


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def brute_groups(events, min_days):
    days, flagged = defaultdict(set), set()
    for org, dt, token, smid, phone, score in events:
        if token is not None:
            for kind, other in (("smid", smid), ("phone", phone)):
                if other is not None:
                    days[org, token, kind, other].add(dt)
            if score is not None and score >= 700:
                flagged.add((org, token))
    near = defaultdict(set)
    for (org, token, kind, other), seen in days.items():
        if len(seen) >= min_days:
            near[org, "tokenid", token].add((org, kind, other))
            near[org, kind, other].add((org, "tokenid", token))
    out, done = Counter(), set()
    for start in list(near):
        if start not in done:
            group, left = {start}, [start]
            while left:
                for node in near[left.pop()] - group:
                    group.add(node)
                    left.append(node)
            done |= group
            accounts = sorted(node[2] for node in group if node[1] == "tokenid")
            bad = sum((start[0], a) in flagged for a in accounts)
            if len(accounts) > 1:
                out.update((org, accounts[0], kind, name, len(accounts), bad) for org, kind, name in group)
    return out


def test_linked_accounts_match_a_plain_search(spark):
    draw = random.Random(4)
    pick = lambda letter, n: draw.choice([None] + [f"{letter}{k}" for k in range(n)])
    rows = [(pick("t", 3) or "t0", draw.randrange(4), pick("a", 60), pick("d", 70), pick("p", 70), draw.choice([None, 1, 700])) for _ in range(1500)]
    rows += [("hot", day, f"x{k}", "emulator", None, 0) for k in range(300) for day in (1, 2)]
    rows += [("one", 1, "a", "d", None, 0), ("one", 1, "b", "d", None, 0)]  # a single day links nothing
    rows += [("text", day, name, "a", name, 0) for day in (1, 2) for name in ("a", "A", "a ")]
    events = spark.createDataFrame(rows, "organization string, dt int, tokenid string, smid string, phone string, score long")
    assert rows_of(linked_accounts.linked_account_groups(events)) == brute_groups(rows, 2)
    assert linked_accounts.linked_account_groups(events.limit(0)).count() == 0


def test_linked_accounts_of_the_feeds(spark, folder):
    ae, captcha = jobs.read_ae(spark, folder).collect(), jobs.read_captcha(spark, folder).collect()
    rows = [(r.organization, r.dt, r.tokenid, r.smid, r.phone, r.score) for r in ae]
    rows += [(r.organization, r.dt, r.tokenid, r.smid, None, None) for r in captcha]
    assert rows_of(jobs.linked_account_groups(spark, folder)) == brute_groups(rows, 2)


def test_activity_of_past_periods(spark, folder, scratch_dir):
    periods = ((20261102, 20261108), (20261106, 20261114))
    seen = [defaultdict(set), defaultdict(set)]
    for row in jobs.entity_observations(spark, folder).collect():
        if row.ts_ms is not None:
            day = 20261101 + (row.ts_ms - START) // DAY_MS
            for found, (first, last) in zip(seen, periods):
                if first <= day <= last:
                    found[row.organization, False, row.kind].add(row.entity_id)
                    found["all", True, row.kind].add(row.entity_id)
    path = f"{scratch_dir}/summaries"
    jobs.write_activity_summaries(spark, folder, path)
    found = {tuple(r[:3]): r[3:] for r in jobs.activity_between(spark, folder, *periods, path).collect()}
    assert set(found) == set(seen[0]) | set(seen[1]) | {("all", True, kind) for kind in ("smid", "tokenid", "ip", "phone")}
    for key, (a, b, both) in found.items():
        one, two = seen[0][key], seen[1][key]
        for got, exact, bound in ((a, len(one), len(one)), (b, len(two), len(two)), (both, len(one & two), len(one | two))):
            assert abs(got - exact) <= 0.05 * bound + 2 and (exact or got <= 2)
        assert bool(a) == bool(one) and bool(b) == bool(two)
    swapped = {tuple(r[:3]): (r[4], r[3], r[5]) for r in jobs.activity_between(spark, folder, periods[1], periods[0], path).collect()}
    assert swapped == {key: tuple(row) for key, row in found.items()}


def test_no_activity_in_a_period(spark):
    empty = activity_periods.daily_summaries(
        spark.createDataFrame([("t", "ip", "1", None)], "organization string, kind string, entity_id string, ts_ms long")
    )
    rows = activity_periods.activity_between(empty, (20261101, 20261102), (20261103, 20261103)).collect()
    assert {tuple(row) for row in rows} == {("all", True, kind, 0, 0, 0) for kind in ("smid", "tokenid", "ip", "phone")}


def test_flags_match_the_state_before_each_event(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    base, last = 20261031, 20261105
    states = {base: jobs.convert_state(spark, folder)} | {d: jobs.rebuild_state(spark, folder, d) for d in range(20261101, last)}
    flags = {d: {tuple(r)[:3]: r.is_black for r in state.collect()} for d, state in states.items()}

    def flag(row, kind):
        value = row[kind]
        if value is None or row.ts_ms is None:
            return None
        day = row.ts_ms // DAY_MS - START // DAY_MS + 20261101
        newest = min(row.dt, day if day > 20261100 else base) - 1
        newest = base if newest == 20261100 else newest
        return flags[newest].get((row.organization, kind, value), 0) if newest >= base else None

    found = jobs.flags_at_event(spark, folder).where(f"dt <= {last}").collect()
    assert len(found) == jobs.late_event_counts(spark, folder).where(f"dt <= {last}").selectExpr("sum(events)").first()[0]
    assert any(row.ip_flag for row in found) and any(row.tokenid_flag is None and row.tokenid for row in found)
    for row in found:
        for kind in ("tokenid", "ip", "phone"):
            assert row[f"{kind}_flag"] == flag(row, kind), (row, kind)


def brute_networks(ips, one_in):
    flagged = {ip for ip, bad in ips if bad}
    left, out = set(flagged), Counter()
    for length in range(31, -1, -1):
        groups = defaultdict(set)
        for ip in left:
            groups[ipaddress.ip_network((ip, length), strict=False)].add(ip)
        for network, own in groups.items():
            if len(own) >= 2 and len(own) * one_in >= len(flagged):
                left -= own
                inside = lambda some: sum(ipaddress.ip_address(ip) in network for ip in some)
                out[str(network), len(own), inside(flagged), inside({ip for ip, _ in ips})] += 1
    return out


@pytest.mark.parametrize("one_in", [1, 6, 50])
def test_networks_match_a_plain_search(spark, one_in):
    draw = random.Random(one_in)
    ips = {f"10.{draw.choice([0, 0, 1, 200])}.{draw.randrange(4)}.{draw.randrange(60)}": draw.random() < 0.3 for _ in range(400)}
    ips |= {f"{draw.randrange(256)}.{draw.randrange(256)}.1.255": True for _ in range(40)} | {"0.0.0.0": True, "255.255.255.255": True}
    odd = ["1.2.3", "1.2.3.256", "01.2.3.4", " 1.2.3.4", "1.2.3.4\n", "::1", "", "1.2.3.4.5", "１.2.3.4"]
    rows = [("t", "ip", ip, int(bad)) for ip, bad in ips.items()] + [("u", "ip", ip, 0) for ip in list(ips)[:50]]
    rows += [("t", "ip", ip, 1) for ip in odd] + [("t", "phone", "9.9.9.9", 1)]
    state = spark.createDataFrame(rows, "organization string, kind string, entity_id string, is_black int")
    found = rows_of(networks.flagged_networks(state, one_in))
    assert found == brute_networks([(ip, bad) for ip, bad in ips.items()], one_in)
    assert networks.flagged_networks(state.where("is_black = 0"), one_in).count() == 0


def brute_shifts(rows, timeouts):
    by_uri = defaultdict(list)
    for dt, uri, cost in rows:
        by_uri[uri].append((dt, cost))
    at = lambda costs, enough: next((c for c in sorted(set(costs)) if enough(sum(x <= c for x in costs))), None)
    out = Counter()
    for uri, requests in by_uri.items():
        best = (0.0, 0, 0.0)
        for split in sorted({dt for dt, _ in requests})[1:]:
            a, b = [c for dt, c in requests if dt < split], [c for dt, c in requests if dt >= split]
            gap = max(abs(sum(x <= c for x in a) / len(a) - sum(x <= c for x in b) / len(b)) for c in set(a + b))
            best = max(best, (gap * math.sqrt(len(a) * len(b) / (len(a) + len(b))), -split, gap))
        shift = -best[1] if best[0] > 2.2 and best[2] >= 0.1 else None
        before = [c for dt, c in requests if shift and dt < shift]
        after = [c for dt, c in requests if not shift or dt >= shift]
        median = lambda costs: at(costs, lambda n: 2 * n >= len(costs))
        proposed = at(after, lambda n: 100 * (len(after) - n) <= len(after))
        out[uri, len(requests), shift, median(before), median(after), timeouts.get(uri), proposed] += 1
    return out


def test_latency_shifts_match_a_plain_search(spark):
    draw = random.Random(6)
    rows = []
    for uri, day, times in (("/steady", 99, 1), ("/slower", 5, 4), ("/faster", 3, 0.5), ("/rare", 2, 9)):
        for dt in range(1, 9):
            n = 2 if uri == "/rare" else 60
            rows += [(dt, uri, round(draw.lognormvariate(3, 0.5) * (times if dt >= day else 1), 1)) for _ in range(n)]
    rows += [(1, "/once", 5.0), (1, "/once", 5.0), (3, "/ties", 1.0), (4, "/ties", 1.0)]
    timeouts = {"/slower": 50.0, "/other": 1.0}
    requests = spark.createDataFrame(rows, "dt int, uri string, cost double")
    found = rows_of(latency_shifts.latency_shifts(requests, spark.createDataFrame(list(timeouts.items()), "uri string, timeout double")))
    assert found == brute_shifts(rows, timeouts)
    assert {row[0]: row[2] for row in found} == {"/steady": None, "/slower": 5, "/faster": 3, "/rare": None, "/once": None, "/ties": None} | {
        row[0]: row[2] for row in found if row[0] == "/rare"
    }


def test_feed_keys_of_each_day(spark):
    docs = {
        1: [{"a": 1, "b": {"x.y": "s", "~/": None}}, {"a": "1"}, {"a": 1}],
        2: [{"a": 1, "b": {"x.y": True, "~/": 0}, "c": [{"d": 1}]}],
        3: ["[1]", "{broken", "", '{"a": NaN}'],
        4: [{"b": 2.5, "": {}}],
    }
    rows = [("ae", dt, d if isinstance(d, str) else json.dumps(d)) for dt, some in docs.items() for d in some] + [("fp", 2, '{"a": null}')]
    found = feed_schema.feed_schema_history(spark.createDataFrame(rows, "source string, dt int, line string"))
    assert rows_of(found) == Counter({
        ("ae", 1, "/a", "number,string", None, 3, "first"): 1,
        ("ae", 1, "/b", "object", None, 1, "first"): 1,
        ("ae", 1, "/b/x.y", "string", None, 1, "first"): 1,
        ("ae", 2, "/a", "number", "number,string", 1, "retyped"): 1,
        ("ae", 2, "/b", "object", "object", 1, "same"): 1,
        ("ae", 2, "/b/x.y", "boolean", "string", 1, "retyped"): 1,
        ("ae", 2, "/b/~0~1", "number", None, 1, "appeared"): 1,
        ("ae", 2, "/c", "array", None, 1, "appeared"): 1,
        ("ae", 4, "/a", None, "number", 0, "vanished"): 1,
        ("ae", 4, "/b", "number", "object", 1, "retyped"): 1,
        ("ae", 4, "/b/x.y", None, "boolean", 0, "vanished"): 1,
        ("ae", 4, "/b/~0~1", None, "number", 0, "vanished"): 1,
        ("ae", 4, "/c", None, "array", 0, "vanished"): 1,
        ("ae", 4, "/", "object", None, 1, "appeared"): 1,
    })


def test_a_busy_endpoint_is_dealt_by_day(spark):
    requests = spark.range(300).selectExpr("int(20261101 + id % 3) dt", "'/busy' uri", "double(id % 50) cost")
    found = latency_shifts.latency_shifts(requests, spark.createDataFrame([("/busy", 10.0)], "uri string, timeout double"))
    assert re.search(r"hashpartitioning\(uri#\d+, split#\d+", found._jdf.queryExecution().executedPlan().toString())
