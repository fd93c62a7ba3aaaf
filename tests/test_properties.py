"""Property tests: generated inputs checked against plain-Python statements of
the same rules."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import base_id
from quarry.sources import incremental

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_base_id(text):
    """The base-id rule in plain Python."""
    if text is None:
        return None
    digits = text[1:11].strip()
    if not digits.isdigit():
        return None
    n = int(digits)
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "x").rjust(3, "0")[:3]


base_numbers = st.one_of(
    st.none(),
    st.builds(lambda d, lower, pad: ("b" if lower else "B") + d + (" " if pad else ""),
              st.text("0123456789", min_size=1, max_size=6), st.booleans(), st.booleans()),
    st.text("BX0123456789K ", min_size=0, max_size=8),
)


@SETTINGS
@given(st.lists(base_numbers, min_size=1, max_size=40))
def test_base_id_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [r[0] for r in df.select(base_id("n")).collect()]
    assert got == [expected_base_id(v) for v in values]


@SETTINGS
@given(hours=st.lists(st.integers(0, 24 * 6 - 1), min_size=0, max_size=30),
       split=st.integers(1, 24 * 6 - 1))
def test_adjacent_windows_equal_one_run(spark, tmp_path_factory, hours, split):
    root = str(tmp_path_factory.mktemp(f"w{uuid.uuid4().hex[:8]}"))
    day = dt.datetime(2024, 1, 1)
    rows = [(day + dt.timedelta(hours=h, minutes=i % 60), i) for i, h in enumerate(hours)]
    data = spark.createDataFrame(rows, "k timestamp_ntz, v int")
    mid, end = day + dt.timedelta(hours=split), day + dt.timedelta(days=6)
    work = os.path.join(root, "work")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    incremental.replace_interval(data, a, "k", day, mid, work).count()
    split_run = incremental.replace_interval(data, a, "k", mid, end, work)
    whole = incremental.replace_interval(data, b, "k", day, end, work)
    assert sorted(map(tuple, split_run.collect())) == sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, whole.collect())) == sorted(rows)
