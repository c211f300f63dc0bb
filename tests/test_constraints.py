"""Placement-constraint eligibility against a brute-force evaluation in plain Python."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens.plans import constraints
from tracelens.sources import load_table


def _num(x):
    try:
        v = float(x)
        return None if math.isnan(v) else v
    except (TypeError, ValueError):
        return None


def brute_force(tc: pd.DataFrame, ma: pd.DataFrame, me: pd.DataFrame):
    machines = sorted(set(me.machine_id))
    me = me.sort_values(["time", "event_type"], kind="stable")

    def up(m, t):
        rows = me[(me.machine_id == m) & (me.time <= t)]
        if rows.empty:
            return False
        # the machine's state after its last event at or before t
        return int(rows.iloc[-1].event_type) != 1

    def attr(m, name, t):
        rows = ma[(ma.machine_id == m) & (ma.attribute_name == name) & (ma.time <= t)]
        if rows.empty:
            return None, False
        last = rows[rows.time == rows.time.max()]
        if last.attribute_deleted.fillna(False).astype(bool).any():
            return None, False
        vals = [v for v in last.attribute_value if v is not None and not (isinstance(v, float) and math.isnan(v))]
        return (max(vals) if vals else None), True

    def sat(m, op, name, v, t):
        a, present = attr(m, name, t)
        v_null = v is None or (isinstance(v, float) and math.isnan(v))
        if op == 0:
            return (not present) if v_null else (present and a == v)
        if op == 1:
            return present if v_null else (not present or a != v)
        an, vn = _num(a) if present else None, None if v_null else _num(v)
        if an is None or vn is None:
            return False
        return an < vn if op == 2 else an > vn

    out = []
    tc = tc.drop_duplicates(["job_id", "task_index", "time", "comparison_operator", "attribute_name",
                             "attribute_value"])
    for (job, task, t), grp in tc.groupby(["job_id", "task_index", "time"]):
        cons = list(grp[["comparison_operator", "attribute_name", "attribute_value"]].itertuples(index=False))
        n = sum(1 for m in machines if up(m, t) and all(sat(m, int(c[0]), c[1], c[2], t) for c in cons))
        out.append((int(job), int(task), int(t), len(cons), n))
    return out


def test_hand_made(spark):
    # made-up machines, attributes and constraints for the test
    # machine 1 has arch=x and cores=4, machine 2 arch=y, machine 3 is removed at time 50
    me = table(spark, "machine_events", ["time", "machine_id", "event_type"],
               [(0, 1, 0), (0, 2, 0), (0, 3, 0), (50, 3, 1)])
    ma = table(spark, "machine_attributes",
               ["time", "machine_id", "attribute_name", "attribute_value", "attribute_deleted"],
               [(0, 1, "arch", "x", False), (0, 1, "cores", "4", False), (0, 2, "arch", "y", False),
                (0, 3, "arch", "x", False), (30, 2, "arch", None, True)])
    tc = table(spark, "task_constraints",
               ["time", "job_id", "task_index", "comparison_operator", "attribute_name", "attribute_value"],
               [(10, 1, 0, 0, "arch", "x"),            # machines 1 and 3
                (60, 1, 1, 0, "arch", "x"),            # machine 3 is gone: 1
                (10, 1, 2, 1, "arch", "x"),            # only machine 2
                (40, 1, 3, 1, "arch", "x"),            # machine 2 lost the attribute: still 1
                (10, 1, 4, 3, "cores", "2"),           # machine 1
                (10, 1, 5, 3, "cores", "2"), (10, 1, 5, 1, "arch", "x"),   # contradiction: 0
                (10, 1, 6, 0, "gpu", None)])           # nobody has gpu: all 3
    got = constraints.constraint_eligible_machines(tc, ma, me).collect()
    assert_same_rows(got, [(1, 0, 10, 1, 2), (1, 1, 60, 1, 1), (1, 2, 10, 1, 1), (1, 3, 40, 1, 1),
                           (1, 4, 10, 1, 1), (1, 5, 10, 2, 0), (1, 6, 10, 1, 3)])
    expected = brute_force(tc.toPandas(), ma.toPandas(), me.toPandas())
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_on_samples(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    tc, ma, me = (load_table(spark, path, t) for t in ("task_constraints", "machine_attributes", "machine_events"))
    got = constraints.constraint_eligible_machines(tc, ma, me).collect()
    assert_same_rows(got, brute_force(tc.toPandas(), ma.toPandas(), me.toPandas()))


def test_job_with_checkpoints_equals_analysis(spark, data_root):
    from tracelens import jobs

    path = os.path.join(data_root, "sf0.001")
    tc, ma, me = (load_table(spark, path, t) for t in ("task_constraints", "machine_attributes", "machine_events"))
    assert_same_rows(jobs.constraint_eligible_machines(spark, path).collect(),
                     constraints.constraint_eligible_machines(tc, ma, me).collect())


def test_blocks_and_slices_add_up(spark, data_root, monkeypatch):
    # every machine and nearly every submission in a group of its own
    for name, value in (("BLOCK_MACHINES", 1), ("SLICE_US", 200 * 3_600_000_000), ("SLICE_QUERIES", 40), ("ANSWER_BYTES", 64)):
        monkeypatch.setattr(constraints, name, value)
    path = os.path.join(data_root, "sf0.001")
    tc, ma, me = (load_table(spark, path, t) for t in ("task_constraints", "machine_attributes", "machine_events"))
    got = constraints.constraint_eligible_machines(tc, ma, me).collect()
    assert_same_rows(got, brute_force(tc.toPandas(), ma.toPandas(), me.toPandas()))


def test_different_constraints_cost_little_more_than_one():
    # made-up machines, each with a value of its own; every query asks for one of these values
    machines, asked = 120_000, 3_000
    ids, none = np.arange(machines), np.zeros(machines, np.int64)
    state = pa.table({"machine_id": np.tile(ids, 2), "name": np.concatenate([none, none + 1]), "value": np.concatenate([none, ids]),
                      "number": np.zeros(2 * machines), "valid_from": np.tile(none, 2),
                      "valid_to": np.full(2 * machines, constraints._FAR), "in_service": np.repeat([True, False], machines)})

    def seconds(values: int) -> float:
        members = [[{"test": constraints.EQUAL, "name": 1, "value": i % values, "number": 0.0}] for i in range(asked)]
        number = np.arange(asked)
        queries = pa.table({"sig": number, "constraint_count": np.ones(asked, np.int64), "epoch": number, "time": number + 1,
                            "members": pa.array(members)})
        began = time.process_time()
        assert constraints.eligible_in_block(queries, state)["eligible"].to_pylist() == [1] * asked
        return time.process_time() - began

    one, all_different = (min(seconds(values) for _ in range(3)) for values in (1, asked))
    assert all_different < 8 * one
