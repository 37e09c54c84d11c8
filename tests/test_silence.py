"""Silence alarms against a record-by-record simulation, on a made-up log delivered in different batches."""

from __future__ import annotations

import random
import re

import pytest

from tessera.operators.silence import records_once, silence_alarms
from tests.test_plans import plan_text


def made_up_log():
    rng = random.Random(3)
    rows, clock = [], 0
    for seq in range(900):
        clock += rng.choice([0, 5, 20, 200, 4000]) if rng.random() < 0.2 else 1
        vessel = f"{100000000 + min(rng.randrange(40), rng.randrange(40))}"
        late = rng.choice([0, 0, 0, 60, 7100, 7200, 7300, 20000])
        rows.append((seq, vessel if rng.random() < 0.97 else "12", clock - late if rng.random() < 0.98 else None))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def simulated(rows):
    clock, seen, alarms, done = None, {}, [], set()
    for seq, vessel, t in rows:
        if seq in done or t is None or len(vessel) != 9:
            continue
        done.add(seq)
        if clock is None or t > clock - 7200:
            seen[vessel] = max(t, seen.get(vessel, t))
        clock = t if clock is None else max(clock, t)
        for silent in [v for v, last in seen.items() if clock >= last + 7200]:
            alarms.append((silent, seen.pop(silent), seq))
    return sorted(alarms)


def test_records_are_shuffled_once_by_seq_and_once_by_vessel(spark):
    made_up = [(seq, vessel, t * 1_000_000) for seq, vessel, t in made_up_log() if t is not None]
    batch = spark.createDataFrame(made_up, "seq long, mmsi string, _t long")
    kept = []

    def keep(df):
        kept.append(df.persist())
        df.count()
        return df

    records = keep(records_once(batch))
    alarms, _ = silence_alarms(records, spark.createDataFrame([], "mmsi string, _t long"), None, max(t for _, _, t in made_up), 2.0, keep)
    assert alarms.count() > 20
    # the plans of persisted frames are part of the text, some of them several times
    shuffles = set(re.findall(r"Exchange.*\nInput[^:]*: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", plan_text(alarms)))
    for df in reversed(kept):
        df.unpersist()
    of_records = [re.sub(r"#\d+L?", "", keys) for columns, keys in shuffles if "seq#" in columns and "mmsi#" in columns]
    assert sorted(of_records) == ["_hour", "_slice", "mmsi, _slice"]
