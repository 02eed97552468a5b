"""Property tests of the histogram forms on random pixel rows, against a Python count."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huegraph.operators import histogram as H

PIXEL_SCHEMA = "image_id long, red int, green int, blue int"
value = st.one_of(st.none(), st.integers(0, 5), st.sampled_from([-1, 256, 300, 4095]))
rows = st.lists(st.tuples(st.integers(1, 3), value, value, value), min_size=1, max_size=30)


def _expected(pixels):
    out = {}
    for channel, k in ((1, 1), (2, 2), (3, 3)):
        values = [p[k] for p in pixels]
        for v, n in Counter(v for v in values if v is not None).items():
            out[(channel, v)] = n
        if any(v is None for v in values):
            out[(channel, None)] = 0
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pixels=rows)
def test_histogram_forms_agree_with_a_count(spark, pixels):
    df = spark.createDataFrame(pixels, PIXEL_SCHEMA)
    want = _expected(pixels)
    for hist in (H.color_histogram(df), H.color_histogram_two_phase(df, by=("image_id",)),
                 H.color_histogram_by_channel(df)):
        assert {(r.channel, r.intensity): r.n_pixels for r in hist.collect()} == want
    nested = H.flatten_histogram(H.nest_histogram(H.color_histogram(df)))
    assert {(r.channel, r.intensity): r.n_pixels for r in nested.collect()} == want
