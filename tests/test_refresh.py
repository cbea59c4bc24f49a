"""A second full refresh with the same inputs and run date leaves the same tables."""

from cinelake.jobs import warehouse
from cinelake.jobs.common import lake_for


def snapshot(spark, root):
    lake = lake_for(spark, root)
    out = {}
    for layer, names in (("silver", ("ott", "location", "theatre")), ("gold", ("dim_movies", "fact_streaming", "fact_theatre"))):
        for name in names:
            rows = lake.read(layer, name).collect()
            out[(layer, name)] = sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
    return out


def test_rerun_converges(spark, sf0001):
    first = sorted(tuple(r) for r in warehouse.full_refresh_run(spark, sf0001, as_of="2026-07-01").collect())
    tables = snapshot(spark, sf0001)
    second = sorted(tuple(r) for r in warehouse.full_refresh_run(spark, sf0001, as_of="2026-07-01").collect())
    assert first == second
    assert snapshot(spark, sf0001) == tables
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("gold", "fact_streaming")] == counts[("silver", "ott")] == counts[("catalog", "fact_streaming")]
