"""Judge clients and the per-task call throttle.

A client is any object that can be pickled and has

* ``name``, which goes into the call log,
* ``settings``, a text that changes when the same request may get another reply (model, version,
  temperature), and
* ``call(request, attempt)``, which gets one request record (its prompt plus the fields the prompt was
  built from) and returns the raw reply and the tokens used, or None for these. It raises ``JudgeError``
  where another attempt may help; any other exception is final for its request.

Connections belong in ``call``, opened on first use, since the client is sent to the executors. Stand-ins
for running the scoring dataflow without a model: ``WordShareJudge``, and the ``JudgeSpec`` kinds ``overlap``,
which answers from word overlap, and ``replay``, which repeats replies recorded in a call log.
"""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import re
import sys
import time
import types
from dataclasses import dataclass

from pyspark import cloudpickle

# Code in this module runs inside Python workers; pickle it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORDS = re.compile(r"[^\W_]+")
# Replies the replay judge gives for attempts the log does not hold: valid and empty.
DEFAULT_REPLIES = {
    "score": '{"score": 5, "reason": "no recorded reply"}',
    "verdicts": '{"verdicts": []}',
    "statements": '{"statements": []}',
}


class JudgeError(Exception):
    """A failed judge call (transport error, rate limit, server error)."""


def _items(value) -> list:
    """A list-valued request field (Arrow hands arrays over as numpy arrays) as a list."""
    return [] if value is None else list(value)


def words(text: str | None) -> set[str]:
    """Distinct lower-cased letter/digit words."""
    return set(_WORDS.findall((text or "").lower()))


@dataclass(frozen=True)
class JudgeSpec:
    """Which judge to use: 'overlap' or 'replay' (stand-ins), with the share of a statement's
    words that must occur in the target for an overlap 'yes'. The default makes about half of
    the stand-in answers pass relevancy, so every triage cluster is populated."""

    kind: str = "overlap"
    name: str = "overlap-judge"
    yes_share: float = 0.05

    @property
    def settings(self) -> str:
        return repr(self)


def identity(judge) -> str:
    """A short text that is different for judges that may reply differently."""
    return hashlib.md5(f"{judge.name}|{judge.settings}".encode()).hexdigest()


class WordShareJudge:
    """Scores an answer from 0 to 10 by the share of the expected answer's words that it has.

    Words are runs of ASCII letters and digits, in any case. An expected answer without words can't be judged.
    """

    name, settings = "word-share", "1"

    def call(self, request: dict, attempt: int) -> tuple[str, int | None]:
        expected, answer = (set(re.findall("[a-z0-9]+", re.sub("[A-Z]+", lambda m: m[0].lower(), request[k]))) for k in ("expected", "answer"))
        if not expected:
            raise ValueError("the expected answer has no words")
        return json.dumps({"score": 10 * len(expected & answer) // len(expected), "reason": "words in common"}), None


class OverlapJudge:
    def __init__(self, spec: JudgeSpec):
        self.spec = spec

    def call(self, request: dict, attempt: int) -> tuple[str, int]:
        schema = request.get("schema_name")
        if schema == "score":
            expected = words(request.get("expected"))
            share = len(expected & words(request.get("answer"))) / len(expected) if expected else 0.0
            reply = json.dumps({"score": round(10 * share, 4), "reason": "word overlap with the expected answer"})
        elif schema == "verdicts":
            target = words(request.get("target"))
            verdicts = []
            for s in _items(request.get("statements")):
                w = words(s)
                yes = bool(w) and len(w & target) / len(w) >= self.spec.yes_share
                verdicts.append({"verdict": "yes" if yes else "no"})
            reply = json.dumps({"verdicts": verdicts})
        else:
            reply = "no structured reply requested"
        prompt = request.get("prompt") or ""
        return reply, len(prompt) // 4 + len(reply) // 4


class ReplayJudge:
    """Replays a request's recorded attempts: its ``replay`` field lists (attempt, reply, error, tokens)."""

    def __init__(self, spec: JudgeSpec):
        self.spec = spec

    def call(self, request: dict, attempt: int) -> tuple[str, int]:
        for rec in _items(request.get("replay")):
            if rec["attempt"] == attempt:
                if rec["error"] is not None:
                    raise JudgeError(rec["error"])
                tokens = rec["tokens"]
                return rec["reply"], int(tokens) if tokens is not None else None
        return DEFAULT_REPLIES.get(request.get("schema_name"), "no recorded reply"), None


_CACHE: dict[JudgeSpec, object] = {}


def load(spec):
    """The judge for a ``JudgeSpec``, built once per worker process; a caller's client as it is."""
    if not isinstance(spec, JudgeSpec):
        return spec
    if spec not in _CACHE:
        if spec.kind == "overlap":
            _CACHE[spec] = OverlapJudge(spec)
        elif spec.kind == "replay":
            _CACHE[spec] = ReplayJudge(spec)
        else:
            raise ValueError(f"unknown judge kind {spec.kind!r}")
    return _CACHE[spec]


class VirtualClock:
    """A clock that advances instead of sleeping: stand-in judges answer instantly, and tests
    can check the throttle's schedule without waiting."""

    def __init__(self, start: dt.datetime):
        self.t = start.timestamp()

    def now(self) -> float:
        return self.t

    def sleep(self, seconds: float) -> None:
        self.t += seconds


class WallClock:
    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class Throttle:
    """A task's share of the judge budget: calls and tokens started in the last 60 s.

    Before a call it waits until fewer than ``rpm`` calls are in the window and the window's
    tokens plus the call's estimate fit ``tpm``. A call larger than the share first saves up: it waits
    until no call was started for as many minutes as it needs shares. After a call it
    records the actual usage (the estimate when the backend reports none), once per call.
    """

    WINDOW_S = 60.0

    def __init__(self, rpm: float, tpm: float, clock):
        self.rpm, self.tpm, self.clock = max(rpm, 1), tpm, clock
        self.last = clock.now()
        self.log: collections.deque[tuple[float, int]] = collections.deque()

    def _prune(self) -> None:
        now = self.clock.now()
        while self.log and self.log[0][0] <= now - self.WINDOW_S:
            self.log.popleft()

    def wait_for(self, estimate: int) -> None:
        if estimate > self.tpm:
            self.clock.sleep(max(self.last + self.WINDOW_S * estimate / self.tpm - self.clock.now(), 0))
            return
        self._prune()
        while len(self.log) >= self.rpm or sum(t for _, t in self.log) + estimate > self.tpm:
            self.clock.sleep(max(self.log[0][0] + self.WINDOW_S - self.clock.now(), 1e-6))
            self._prune()

    def record(self, started: float, tokens: int) -> None:
        self.log.append((started, tokens))
        self.last = started


def worker_throttle(rpm: float, tpm: float) -> Throttle:
    """The throttle of this worker process on the real clock; it outlives tasks, so that these share one window."""
    module = sys.modules.setdefault("_tuneval_throttles", types.ModuleType("_tuneval_throttles"))
    throttles = module.__dict__.setdefault("by_share", {})
    return throttles.setdefault((rpm, tpm), Throttle(rpm, tpm, WallClock()))
