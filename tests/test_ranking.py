"""Prefix sums over value ranges against plain running sums, for several numbers of ranges."""

from __future__ import annotations

import random

import pytest

from cardwise.operators.ranking import exclusive_prefix_sums


@pytest.mark.parametrize("buckets", [1, 2, 3, 16, 50])
def test_prefix_sums_do_not_depend_on_the_ranges(spark, buckets):
    pick = random.Random(buckets)
    rows = [(key, pick.randint(1, 9)) for key in sorted(pick.sample(range(-1000, 1000), 300))]
    got = exclusive_prefix_sums(spark.createDataFrame(rows, "key int, n int"), "key", ["n"], buckets=buckets).collect()
    above, want = 0, {}
    for key, n in rows:
        want[key] = above
        above += n
    assert {r.key: r.n_before for r in got} == want
    assert {r.n_total for r in got} == {above}
