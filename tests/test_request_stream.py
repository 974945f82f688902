"""Live request counts at the edge of the lateness limit."""

import datetime as dt

from carelens.schemas import DASHBOARD_REQUESTS
from carelens.streaming.request_streams import run_tab_counts, tab_counts_table


def test_request_exactly_an_hour_late_counts(spark, tmp_path):
    """The requests are made up; each batch arrives after the watermark of the one before is set."""
    noon, hour = dt.datetime(2024, 3, 1, 12), dt.timedelta(hours=1)
    request = lambda i, made, received: (i, 1, made, received, "dashboard1", None, None, None, None, None)
    batches = [
        [request(1, noon, noon)],
        [request(2, noon - hour, noon), request(3, noon - hour - dt.timedelta(seconds=1), noon), request(1, noon, noon)],
        [request(4, noon, noon + hour), request(2, noon - hour, noon)],
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for batch in batches:
        spark.createDataFrame(batch, DASHBOARD_REQUESTS).coalesce(1).write.mode("append").parquet(source)
        run_tab_counts(spark, source, out)
    found = {(r.window_start, r.tab): r.n for r in tab_counts_table(spark, out).collect()}
    assert found == {(noon, "dashboard1"): 2, (noon - hour, "dashboard1"): 1}
