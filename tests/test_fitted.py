"""Stored groupings and the comparison of cuts, against NumPy."""

from datetime import datetime

import numpy as np
from logosift.plans import runs


def test_without_an_earlier_grouping_nothing_joins(spark, table_root):
    found = runs.assign_new_logos(spark, table_root("odd"), cutoff=datetime(2000, 1, 1)).collect()
    assert found and {(r.how, r.cluster_id, r.distance) for r in found} == {("none", None, None)}
