"""Operations followed in a stream: any order of arrival, over several runs."""

from __future__ import annotations

import random

import pytest

from taskweave.streaming.operation_report import TIMEOUT, start_operation_report, update_operation_report

from tests.test_telemetry import LOG_SCHEMA, _log


def _fold(rows):
    """The outcome of each operation, event by event."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    latest, open_, ended = rows[-1][1], {}, {}
    for _, ts, _, service, _, _, cid, kind, op, step, *_ in rows:
        if cid is None or cid in ended:
            continue
        if cid not in open_:
            if kind == "start":
                open_[cid] = [op, service, ts, []]
        elif ts - open_[cid][2] > TIMEOUT:
            continue
        elif kind == "step":
            open_[cid][3].append(step)
        elif kind in ("complete", "fail"):
            ended[cid] = (ts, {"complete": "completed", "fail": "failed"}[kind])
    found = set()
    for cid, (op, service, start, steps) in open_.items():
        end, outcome = ended.get(cid, (None, "abandoned" if latest - start > TIMEOUT else None))
        if outcome:
            found.add((cid, op, service, start.replace(tzinfo=None), end and end.replace(tzinfo=None), outcome,
                       len(steps), steps[-1] if steps else None))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_over_several_runs(spark, scratch, seed):
    pick = random.Random(seed)
    kinds = ["start", "step", "step", "step", "complete", "fail", "call", None]
    # Made-up events of 40 operations over three days; one of them has a third of all events.
    rows = [_log(i, pick.randrange(3 * 86400), service=pick.choice("ab"), kind=pick.choice(kinds), op=pick.choice(["sync", None]),
                 cid=pick.choice(["hot", f"op{pick.randrange(40)}", f"op{pick.randrange(40)}"]), step=pick.choice(["x", "y", None]))
            for i in range(500)] + [_log(900, 5), _log(901, 6, kind="start")]
    pick.shuffle(rows)
    for part in range(4):
        arrived = rows[:(part + 1) * len(rows) // 4]
        spark.createDataFrame(arrived[part * len(rows) // 4:], LOG_SCHEMA).coalesce(2).write.mode("append").parquet(
            f"{scratch}/logs")
        got = [tuple(r) for r in update_operation_report(spark, f"{scratch}/logs", f"{scratch}/report").collect()]
        assert len(got) == len(set(r[0] for r in got)) and set(got) == _fold(arrived)


def test_batches_without_operations(spark, scratch):
    spark.createDataFrame([_log(1, 0)], LOG_SCHEMA).write.parquet(f"{scratch}/logs")
    assert update_operation_report(spark, f"{scratch}/logs", f"{scratch}/report").count() == 0
    start_operation_report(spark, f"{scratch}/logs", f"{scratch}/report").awaitTermination()
