"""Every plan with a result statement in SQL returns the same rows as that SQL in DuckDB.

Run over the smallest scale and over the odd tables, which carry NULLs,
repeated rows and repeated keys.
"""

import math

import pytest

from streamworks.plans import fares, telemetry
from tests.compare import assert_same, duck, tables_dir

SCALES = ["sf0.001", "odd"]
_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(tables_dir(scale))
    return _CONNECTIONS[scale]


def test_new_requests_match_sql_apart_from_storing_time(spark):
    scale = tables_dir("sf0.001")
    df = fares.new_fare_requests(spark, scale)
    assert df.where("current_ts IS NULL").count() == 0
    assert_same(df.drop("current_ts"), _con("sf0.001"), fares.NEW_FARE_REQUESTS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_percentiles_lie_near_their_ranks(spark, scale):
    delays = {}
    for day, delay in _con(scale).execute(telemetry.READING_DELAYS_SQL).fetchall():
        delays.setdefault(day, []).append(float(delay))
    rows = telemetry.reading_delay_profile(spark, tables_dir(scale)).collect()
    assert {r["day"] for r in rows} == set(delays)
    for row in rows:
        found = sorted(delays[row["day"]])
        count = len(found)
        assert (row["readings"], row["max_delay"]) == (count, found[-1])
        assert row["over_allowance"] == sum(d > 10 for d in found)
        for name, part in (("p50_delay", 0.5), ("p95_delay", 0.95), ("p99_delay", 0.99)):
            low = max(math.floor((part - 0.005) * count), 1)
            high = min(math.ceil((part + 0.005) * count), count)
            assert found[low - 1] <= row[name] <= found[high - 1]


@pytest.mark.parametrize("scale", SCALES)
def test_fare_watch_ends_each_stored_request_once(spark, scale):
    rows = fares.fare_watch_chain(spark, tables_dir(scale)).collect()
    stored = _con(scale).execute(f"SELECT request_id FROM ({fares.NEW_FARE_REQUESTS_SQL})").fetchall()
    assert sorted(r["request_id"] for r in rows) == sorted(i for i, in stored)
    for row in rows:
        assert (row["last_drop_date"] is None) == (row["drops"] == 0)
        if row["drops"]:
            assert row["current_price"] < row["first_price"]
        else:
            assert row["current_price"] == row["first_price"]
