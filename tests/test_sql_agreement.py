"""Every query with an exactly defined result is compared with an independent
DuckDB statement over the same raw tables, on the regular data and on the copy
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from quarry.plans import ( incidents
                          )
from quarry.streaming import arrest_notices, incident_stream
from tests.conftest import assert_same, duck

STREAM_CASES = [
    (arrest_notices.incident_stream_arrest_notices_at, arrest_notices.ARREST_NOTICES_SQL),
    (incident_stream.incident_stream_current_at, incidents.INCIDENT_CURRENT_SQL),
    (incident_stream.incident_stream_hourly_counts_at, incident_stream.INCIDENT_STREAM_HOURLY_COUNTS_SQL),
    (incident_stream.incident_stream_weekly_panel_at, incident_stream.INCIDENT_STREAM_WEEKLY_PANEL_SQL),
]


@pytest.mark.parametrize("run,sql", STREAM_CASES, ids=[r.__name__ for r, _ in STREAM_CASES])
def test_streams_match_sql(spark, odd, run, sql):
    assert_same(run(spark, odd), duck(odd, sql))
