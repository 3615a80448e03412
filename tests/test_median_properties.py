"""The exact median over distinct values agrees with NumPy on generated groups."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlane.operators.quantiles import exact_median

groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 20))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=20, deadline=None)
@given(groups)
def test_median_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, v INT")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        want[g] = float(np.median(values)) if values else None
    assert got == want
