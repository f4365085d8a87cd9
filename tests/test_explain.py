"""Trait combinations, effect curves, explained scores and client sessions against direct counts."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from callscope.functions.columns import  label_from_outcome
from callscope.jobs.common import current_calls
from callscope.streaming.sessions import client_sessions


def test_client_sessions_equal_a_walk_over_each_clients_calls(spark, small_dir):
    calls = current_calls(spark, small_dir, ["client_id", "campaign_id", "call_ts", "y"]).withColumn("label", label_from_outcome("y"))
    by_client = defaultdict(list)
    for r in calls.collect():
        by_client[r.client_id].append(r)
    want = set()
    for client, rows in by_client.items():
        rows.sort(key=lambda r: r.call_ts)
        runs = [[rows[0]]]
        for r in rows[1:]:
            if r.call_ts - runs[-1][-1].call_ts <= timedelta(days=7):
                runs[-1].append(r)
            else:
                runs.append([r])
        want |= {(client, s[0].call_ts, s[-1].call_ts, len(s), len({r.campaign_id for r in s}), any(r.label == 1 for r in s)) for s in runs}
    got = [tuple(r) for r in client_sessions(calls).collect()]
    assert set(got) == want and len(got) == len(want)
