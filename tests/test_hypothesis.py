"""Generated inputs: JVM expressions against plain Python statements of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tuneval.functions import judge as J
from tuneval.functions.text import WHITESPACE, strip_ws

PIECES = st.sampled_from(["{", "}", "[", "]", "```", "json", "a", "é", "🚗", '"k": 1', ",", "\n", " ", " ",
                          "　", "\t", "x y", "}{", "```json\n"])
REPLIES = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=20, max_size=40)


def python_extract(reply: str) -> str:
    """The extraction rule, written directly from its definition."""
    s = reply.strip()
    opens = [i for i, c in enumerate(s) if c in "{["]
    closes = [i for i, c in enumerate(s) if c in "}]"]
    if opens and closes and closes[-1] > opens[0]:
        return s[opens[0]:closes[-1] + 1]
    if s.startswith("```"):
        body = s.split("```")[1]
        if body.startswith("json"):
            body = body[4:]
        return body.strip()
    return s


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(REPLIES)
def test_extract_json_matches_rule(spark, replies):
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    got = [row["x"] for row in df.select(J.extract_json("reply").alias("x")).collect()]
    assert got == [python_extract(r) for r in replies]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab é🚗​")), max_size=10),
                min_size=20, max_size=40))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [row["x"] for row in df.select(strip_ws("t").alias("x")).collect()]
    assert got == [t.strip() for t in texts]
