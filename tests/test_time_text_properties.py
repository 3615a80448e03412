"""Time-text parsers agree with a plain-Python reading on generated texts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitlane.functions import duration_ms, lap_time_ms

LAP = re.compile(r"([0-9]+):([0-5][0-9])\.([0-9]{3})")
SECS = re.compile(r"([0-9]+)\.([0-9]{3})")


def python_lap_ms(text):
    m = text is not None and LAP.fullmatch(text)
    return int(m[1]) * 60000 + int(m[2]) * 1000 + int(m[3]) if m else None


def python_duration_ms(text):
    m = text is not None and SECS.fullmatch(text)
    return int(m[1]) * 1000 + int(m[2]) if m else python_lap_ms(text)


digits = st.text("0123456789", min_size=1, max_size=3)
texts = st.one_of(
    st.none(),
    st.builds(lambda m, s, f: f"{m}:{s}.{f}", digits, digits, digits),
    st.builds(lambda s, f: f"{s}.{f}", digits, digits),
    st.sampled_from(["\\N", "", " 1:20.000", "1:20.000 ", "1:20,000", "-1:20.000", "١:20.000"]),
    st.text(max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [tuple(r) for r in df.select(lap_time_ms("t"), duration_ms("t")).collect()]
    assert got == [(python_lap_ms(v), python_duration_ms(v)) for v in values]
