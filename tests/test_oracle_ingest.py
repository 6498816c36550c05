"""Ticket ingest jobs against their reference SQL."""

import os

import pytest

from kerbside import jobs
from kerbside.plans import sql
from tests.frames import assert_same, duckdb_result

QUERIES = ["ingest_violations", "ticket_severity", "dashboard_severity", "approved_rejected_counts", "quarantine_bad_tickets"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, root, scale, name):
    base = os.path.join(root, scale)
    assert_same(getattr(jobs, name)(spark, base), duckdb_result(sql.load(name), base))
