import gc
import os
import time
from collections import deque

import pyarrow as pa
import pytest

from driftline.operators.providers import CallPool, apply_provider


@pytest.mark.parametrize("retry_errors,flaky,bad", [(True, ("B", None, 3), 4), (False, (None, "TimeoutError: slow", 1), 1)])
def test_retries_empty_and_failed_replies_and_keeps_errors(spark, retry_errors, flaky, bad):
    df = spark.createDataFrame([(1, "ok"), (2, "flaky"), (3, "empty"), (4, "bad")], "id int, text string")

    def make():
        seen = {}

        def call(value):
            seen[value] = seen.get(value, 0) + 1
            if value == "ok":
                return "A"
            if value == "flaky":
                if seen[value] < 3:
                    raise TimeoutError("slow")
                return "B"
            if value == "empty":
                return ""
            raise ValueError("cannot")

        return call

    got = {r.id: (r.result, r.error, r.attempts) for r in apply_provider(df, make, "text", attempts=4, concurrent=1,
                                                                         retry_errors=retry_errors).collect()}
    assert got[1] == ("A", None, 1)
    assert got[2] == flaky
    assert got[3] == (None, "empty reply", 4)
    assert got[4] == (None, "ValueError: cannot", bad)


def test_hanging_and_dying_calls_cost_their_time_and_leave_no_process(spark, scratch):
    df = spark.createDataFrame([(i, i) for i in range(60)], "id int, n int").coalesce(1)

    def make():
        open(f"{scratch}/{os.getpid()}", "w").close()

        def call(n):
            if n in (7, 33):
                time.sleep(600)
            if n == 20:
                os._exit(3)
            return str(n)

        return call

    start = time.monotonic()
    got = {r.id: (r.result, r.outcome, r.attempts) for r in apply_provider(df, make, "n", 2, time_limit=0.5).collect()}
    assert time.monotonic() - start < 30
    assert got.pop(7) == got.pop(33) == (None, "timeout", 2) and got.pop(20) == (None, "error", 1)
    assert got == {i: (str(i), "ok", 1) for i in range(60) if i not in (7, 20, 33)}
    started = os.listdir(scratch)
    assert len(started) >= 5 and not any(os.path.exists(f"/proc/{pid}") for pid in started)


def test_children_leave_the_memory_they_share_alone():
    def provider():
        return lambda value: f"{value} {gc.get_freeze_count() > 0}"

    pool = CallPool(provider, 2, 10.0)
    try:
        replies = sorted(reply for *_, reply in pool.attempts(deque([(0, 1), (1, 1)]), pa.array(["a", "b"])))
    finally:
        pool.close()
    assert replies == ["a True", "b True"]
