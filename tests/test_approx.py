"""Approximate reports stay within their stated error of the exact answer."""

import bisect
import os

import duckdb
import pytest

from rangecover.plans import traffic_reports
from rangecover.plans.oracles import oracle_queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("address_hits", "ip_ranges"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_distinct_addresses_within_five_percent(spark, tables):
    folder, con = tables
    sql = oracle_queries()["encode_hit_addresses"].replace(
        "SELECT hit_id, addr, addr IS NOT NULL AS valid FROM hn",
        "SELECT sensor, COUNT(DISTINCT addr) FROM hn WHERE addr IS NOT NULL GROUP BY sensor",
    )
    exact = dict(con.execute(sql).fetchall())
    got = {r.sensor: r.addresses for r in traffic_reports.approx_distinct_addresses_per_sensor(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
