"""Expressions over judge call attempts: error classes, token usage and JSON span extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tuneval.functions.text import WHITESPACE, strip_ws

RATE_LIMIT = "rate_limit"
OTHER = "other"
# Back-off after a failed attempt: a rate limit waits 20 s, any other error 5 s.
RATE_LIMIT_WAIT_S = 20
OTHER_WAIT_S = 5
DEFAULT_RETRIES = 5
DEFAULT_RPM = 120
DEFAULT_TPM = 200_000
DEFAULT_SAFETY = 0.70


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def error_class(error: Column | str) -> Column:
    """'rate_limit' when the lower-cased error has '429' or 'rate_limit', else 'other'; null without error."""
    e = F.lower(_c(error))
    return (F.when(_c(error).isNull(), F.lit(None).cast("string"))
            .when(e.contains("429") | e.contains(RATE_LIMIT), F.lit(RATE_LIMIT))
            .otherwise(F.lit(OTHER)))


def estimated_tokens(prompt_chars: Column | str = "prompt_chars",
                     max_tokens: Column | str = "max_tokens") -> Column:
    """The throttle's pre-call estimate: prompt characters div 4 plus the reply budget."""
    return (F.floor(_c(prompt_chars).cast("long") / F.lit(4)) + _c(max_tokens).cast("long")).cast("long")


def tokens_used(tokens: Column | str = "tokens", prompt_chars: Column | str = "prompt_chars",
                max_tokens: Column | str = "max_tokens") -> Column:
    """Reported usage, or the estimate when the backend reported none."""
    return F.coalesce(_c(tokens).cast("long"), estimated_tokens(prompt_chars, max_tokens))


def budget_limit(tpm: int = DEFAULT_TPM, safety: float = DEFAULT_SAFETY) -> int:
    """Tokens per minute the throttle allows itself: floor(tpm * safety), in exact arithmetic."""
    from fractions import Fraction
    return int(Fraction(tpm) * Fraction(str(safety)))


def extract_json(reply: Column | str) -> Column:
    """Cut the JSON part out of a raw reply.

    The reply is stripped of white space. If it has an opening bracket and a later closing
    bracket, the result runs from the first '{' or '[' through the last '}' or ']', balanced or
    not. Else, for a reply that starts with a code fence, the result is the fence's content up
    to the next fence, without a leading 'json', stripped. Else the stripped reply.
    """
    s = strip_ws(reply)
    o1, o2 = F.instr(s, "{"), F.instr(s, "[")
    first_open = F.when(o1 == 0, o2).when(o2 == 0, o1).otherwise(F.least(o1, o2))
    rev = F.reverse(s)
    r1, r2 = F.instr(rev, "}"), F.instr(rev, "]")
    close_from_end = F.when(r1 == 0, r2).when(r2 == 0, r1).otherwise(F.least(r1, r2))
    last_close = F.length(s) - close_from_end + F.lit(1)
    has_span = (first_open > 0) & (close_from_end > 0) & (last_close > first_open)
    span = F.substring(s, first_open, last_close - first_open + F.lit(1))
    fenced = F.split_part(s, F.lit("```"), F.lit(2))
    fenced = F.when(fenced.startswith("json"), F.substring(fenced, 5, 1 << 30)).otherwise(fenced)
    fenced = F.btrim(fenced, F.lit(WHITESPACE))
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(has_span, span)
            .when(s.startswith("```"), fenced)
            .otherwise(s))
