"""The operator that calls a judge from inside tasks.

It runs as ``mapInPandas`` over repartitioned requests: each task works through Arrow batches with the
caller's client. Its output should be written with ``sources.sinks.save_finished`` and read back before it
is used, since a recomputed stage would call the judge again; jobs in ``plans`` do so.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tuneval.backends import judge as jb
from tuneval.functions import judge as J
from tuneval.sources.tables import JUDGE_CALLS

# Code in this module runs inside Python workers; pickle it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def call_judge(requests: DataFrame, judge, rpm: float = J.DEFAULT_RPM, tpm: float = J.DEFAULT_TPM,
               safety: float = J.DEFAULT_SAFETY, retries: int = J.DEFAULT_RETRIES,
               chunk: int = 200, start: dt.datetime | None = None) -> DataFrame:
    """Send each request, retrying failed calls, and return one judge_calls row per attempt.

    ``judge`` is a client (see ``backends.judge``). Attempts run from the request's ``first_attempt`` up
    to ``retries``. A rate-limited call waits 20 s, another ``JudgeError`` 5 s; a failure on the last attempt
    is terminal. A task sends ``chunk`` requests, so that what it has paid for can be saved
    when it ends. The tasks that run at once hold equal shares of the budget. A request
    that exceeds the whole budget isn't sent and gets one attempt with an error, so it costs only
    its own score; so does any exception of the client. Calls are timed by the real clock, except that
    the stand-ins of ``JudgeSpec`` answer at once and have a clock that only pretends to wait.
    """
    spark = requests.sparkSession
    slots = min(spark.sparkContext.defaultParallelism, max(rpm, 1))
    tasks = max(spark.sparkContext.defaultParallelism, -(-requests.count() // chunk))
    limit = tpm if tpm == math.inf else J.budget_limit(tpm, safety)
    rpm_share, tpm_share = rpm / slots, limit / slots
    t0 = (start or dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc))
    names = [f.name for f in JUDGE_CALLS.fields]
    rate_limit, rate_limit_wait, other_wait = J.RATE_LIMIT, J.RATE_LIMIT_WAIT_S, J.OTHER_WAIT_S

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = jb.load(judge)
        pretend = isinstance(judge, jb.JudgeSpec)
        throttle = jb.Throttle(rpm_share, tpm_share, jb.VirtualClock(t0)) if pretend else jb.worker_throttle(rpm_share, tpm_share)
        clock = throttle.clock
        for pdf in batches:
            rows = []
            for req in pdf.to_dict("records"):
                estimate = int(req["prompt_chars"]) // 4 + int(req["max_tokens"])
                first = int(req.get("first_attempt") or 1)
                if estimate > limit:
                    ts = pd.Timestamp(round(clock.now() * 1e6), unit="us", tz="UTC")
                    rows.append({**{k: req.get(k) for k in names}, "attempt": retries, "ts": ts, "logged_at": ts, "tokens": None,
                                 "reply": None, "error": f"ValueError: about {estimate} tokens exceed the budget of {limit} a minute"})
                    continue
                for attempt in range(first, retries + 1):
                    throttle.wait_for(estimate)
                    started, final = clock.now(), False
                    try:
                        reply, tokens = client.call(req, attempt)
                        error = None
                    except jb.JudgeError as exc:
                        reply, tokens, error = None, None, str(exc)
                    except Exception as exc:  # a client's own failure must not end the other requests
                        reply, tokens, error, final = None, None, f"{type(exc).__name__}: {exc}", True
                    throttle.record(started, tokens if tokens is not None else estimate)
                    ts = pd.Timestamp(round(started * 1e6), unit="us", tz="UTC")
                    rows.append({**{k: req.get(k) for k in names}, "attempt": attempt, "ts": ts, "logged_at": ts,
                                 "tokens": tokens, "reply": reply, "error": error})
                    if error is None or final:
                        break
                    low = error.lower()
                    if "429" in low or rate_limit in low:
                        clock.sleep(rate_limit_wait)
                    elif attempt < retries:
                        clock.sleep(other_wait)
            frame = pd.DataFrame(rows, columns=names)
            frame["tokens"] = frame["tokens"].astype("Int64")
            yield frame

    return requests.repartition(tasks, "request_id").mapInPandas(run, JUDGE_CALLS)
