"""Apply a user's model or remote service to every row of a table.

Calls run inside ``mapInArrow``: each task keeps a few child processes with a client each, and the columns that the
provider does not read pass through unchanged.  A call that fails becomes an ``outcome`` instead of failing the job.
"""

from __future__ import annotations

import gc
import multiprocessing
import os
import threading
import time
from collections import deque
from multiprocessing.connection import Connection, wait

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

START_SECONDS = 60  # a client that is not ready by then fails the task


def _serve(calls: Connection, make_provider, parent: int) -> None:
    """Answer calls until the parent goes, even while one of them hangs."""
    def leave_with_parent():
        while os.getppid() == parent:
            time.sleep(2)
        os._exit(1)

    gc.freeze()  # a collection that visits the parent's objects would copy the memory they share
    threading.Thread(target=leave_with_parent, daemon=True).start()
    call = make_provider()
    calls.send(("ready", None))
    while True:
        value = calls.recv()
        try:
            calls.send(("reply", call(value)))
        except Exception as exc:  # the provider's own failure is data, not a job failure
            calls.send(("error", f"{type(exc).__name__}: {exc}"))


class CallPool:
    """Up to ``size`` calls at once, each ended when its time limit is over.

    Only a process can be ended from outside, so every call runs in a child process.  One that runs out of time is killed
    and replaced; the others go on.
    """

    def __init__(self, make_provider, size: int, time_limit: float | None):
        self.make_provider, self.size, self.time_limit = make_provider, size, time_limit
        self.idle, self.busy = [], {}

    def _start(self) -> None:
        context = multiprocessing.get_context("fork")
        mine, theirs = context.Pipe()
        process = context.Process(target=_serve, args=(theirs, self.make_provider, os.getpid()), daemon=True)
        process.start()
        theirs.close()
        self.idle.append((mine, process))
        if not mine.poll(START_SECONDS) or mine.recv()[0] != "ready":
            raise RuntimeError(f"the provider was not ready within {START_SECONDS} s")

    @staticmethod
    def _end(calls: Connection, process) -> None:
        process.kill()
        process.join()
        calls.close()

    def attempts(self, todo: deque, values: pa.Array):
        """(index, attempt, kind, reply) of each call as it ends; calls put into ``todo`` meanwhile are made too.

        Only the values of running calls are Python objects, so a child started meanwhile takes over little memory.
        """
        while todo or self.busy:
            while todo and len(self.busy) < self.size:
                if not self.idle:
                    self._start()
                calls, process = self.idle.pop()
                at, attempt = todo.popleft()
                end = None if self.time_limit is None else time.monotonic() + self.time_limit
                self.busy[calls] = (process, at, attempt, end)
                calls.send(values[at].as_py())
            ends = [end for *_, end in self.busy.values() if end is not None]
            ready = wait(list(self.busy), max(0.0, min(ends) - time.monotonic()) if ends else None)
            for calls in list(self.busy):
                process, at, attempt, end = self.busy[calls]
                if calls in ready:
                    del self.busy[calls]
                    try:
                        kind, reply = calls.recv()
                        self.idle.append((calls, process))
                    except EOFError:
                        self._end(calls, process)
                        kind, reply = "error", "the provider's process ended"
                    yield at, attempt, kind, reply
                elif end is not None and time.monotonic() >= end:
                    del self.busy[calls]
                    self._end(calls, process)
                    yield at, attempt, "timeout", f"TimeoutError: no reply within {self.time_limit:g} s"

    def close(self) -> None:
        for calls, process in [*self.idle, *((c, p) for c, (p, *_) in self.busy.items())]:
            self._end(calls, process)
        self.idle, self.busy = [], {}


def given(reply) -> str:
    """Whether a reply holds anything."""
    return "empty" if reply in (None, "") else "ok"


def apply_provider(df: DataFrame, make_provider, input_col: str, attempts: int = 4, result_type=StringType(),
                   time_limit: float | None = 10.0, judge=given, retry_errors: bool = False,
                   concurrent: int = 4) -> DataFrame:
    """``df`` plus ``result``, ``outcome``, ``error`` and ``attempts`` columns.

    ``make_provider()`` runs in each child process of a task and returns ``call(value) -> result``.  ``judge(result)`` names
    the outcome, ``ok`` for a good one.  A call that takes over ``time_limit`` seconds (``timeout``) or is not ok is made
    again, up to ``attempts`` times; one that raises (``error``) only with ``retry_errors``.  ``outcome`` and ``error`` tell
    of the last attempt, and only ok calls have a result.
    """
    added = [("result", result_type), ("outcome", StringType()), ("error", StringType()), ("attempts", IntegerType())]
    schema = StructType(df.schema.fields + [StructField(n, t) for n, t in added])
    types = [to_arrow_type(t) for _, t in added]

    def run(batches):
        pool = CallPool(make_provider, concurrent, time_limit)
        try:
            for batch in batches:
                values = batch.column(input_col)
                rows, todo = [None] * len(values), deque((i, 1) for i in range(len(values)))
                for at, attempt, kind, reply in pool.attempts(todo, values):
                    outcome = judge(reply) if kind == "reply" else kind
                    error = None if outcome == "ok" else f"{outcome} reply" if kind == "reply" else reply
                    rows[at] = (reply if outcome == "ok" else None, outcome, error, attempt)
                    if outcome != "ok" and attempt < attempts and (outcome != "error" or retry_errors):
                        todo.appendleft((at, attempt + 1))
                for (name, _), kind, column in zip(added, types, zip(*rows) if rows else [()] * len(added)):
                    batch = batch.append_column(name, pa.array(column, kind))
                yield batch
        finally:
            pool.close()

    return df.mapInArrow(run, schema)


def province_prefix_model():
    """A small stand-in model: the province part of an address (text up to the first 省)."""
    def call(address):
        if address is None:
            raise ValueError("no address")
        cut = address.find("省")
        if cut < 0:
            raise ValueError("no province in address")
        return address[:cut + 1]

    return call
