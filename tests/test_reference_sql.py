"""Each job against its DuckDB reference SQL over the same delivered tables."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck

from chronodim.operators.events import distinct_events
from chronodim.operators.keys import dense_keys
from chronodim.plans import common
from chronodim.plans import dimension_jobs as DJ

# The small scale keeps the suite quick; set REFERENCE_SQL_SCALES to widen it.
SCALES = os.environ.get("REFERENCE_SQL_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("slices", [1, 7])
def test_keys_do_not_depend_on_the_number_of_slices(spark, slices):
    data_dir = f"{data_root()}/sf0.001"
    events = distinct_events(common.event_log(spark, data_dir)).where("op <> 'TERMINATE'")
    keys = dense_keys(events.select("logged_at", "employee_id", "event_seq"),
                      ["logged_at", "employee_id", "event_seq"], "employee_sk", partitions=slices)
    assert_same_rows(keys.select("event_seq", "employee_sk"), duck(data_dir), DJ.SURROGATE_KEYS_SQL)
