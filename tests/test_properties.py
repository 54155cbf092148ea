"""Properties of the stuck count on generated rows (Hypothesis)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sendwatch.operators.stuck import created_recently, for_tenant, stuck_report, union_results
from sendwatch.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 10, 1)

rows = st.lists(
    st.tuples(
        st.sampled_from(["i1", "i2", "i3", "i4", None]),
        st.sampled_from(["db1", "db2"]),
        st.sampled_from(["t1", "t2", "t3"]),
        st.sampled_from(["0100000001", "0100000001-001", " 0100000001", None]),
        st.sampled_from(["CÔNG TY A", "Công ty A", "CÔNG TY A ", None]),
        st.sampled_from([3, 3, 4, None]),
        st.integers(min_value=-30, max_value=5).map(lambda h: AS_OF + dt.timedelta(hours=h)),
        st.none(),
    ),
    max_size=25,
)


def brute_force(data):
    groups = defaultdict(set)
    for inv, src, ten, code, name, status, created, _ in data:
        if status == 3 and created >= AS_OF - dt.timedelta(hours=12):
            ids = groups[(src, ten, code, name)]
            if inv is not None:
                ids.add(inv)
    return sorted(((k[2], k[3], len(v)) for k, v in groups.items()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_grouped_scan_is_union_of_tenant_scans_and_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMAS["invoices"])
    whole = sorted((tuple(r) for r in stuck_report(created_recently(df, AS_OF)).collect()), key=repr)
    per_tenant = union_results(*[stuck_report(created_recently(for_tenant(df, t), AS_OF)) for t in ("t1", "t2", "t3")])
    assert whole == sorted((tuple(r) for r in per_tenant.collect()), key=repr)
    assert whole == brute_force(data)
