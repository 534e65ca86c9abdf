"""Sender reports and the running summary; senders and profiles are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from incidentlens.operators.asof import asof_join
from tests.conftest import data_dir


def test_asof_join_matches_brute_force(spark):
    rng, start = random.Random(1), dt.datetime(2020, 1, 1)
    times = [start + dt.timedelta(days=20 * k) for k in range(40)]
    states = [(k, rng.choice("abc"), rng.choice(times), rng.choice([None, "x", "y"])) for k in range(60)]
    events = [(k, rng.choice(["a", "b", "c", "d", None]), rng.choice([*times, None])) for k in range(300)]
    found = asof_join(
        spark.createDataFrame(events, "id long, sender string, at timestamp"),
        spark.createDataFrame(states, "profile long, sender string, since timestamp, region string"),
        "sender", "at", "since", "profile", ["region"],
    )
    assert found.columns == ["id", "sender", "at", "region"]

    def expected(sender, at):
        known = [(since, profile, region) for profile, s, since, region in states if at and s == sender and since <= at]
        return max(known, key=lambda k: k[:2])[2] if known else None

    assert {r["id"]: r["region"] for r in found.collect()} == {i: expected(s, at) for i, s, at in events}
