"""Always-on jobs run over split streams equal their batch counterparts."""

import os

from driftline.jobs import logs, streams
from tests.test_streaming import _split_by_arrival


def test_failure_alerts_equal_batch(spark, sf001, scratch):
    src = _split_by_arrival(os.path.join(sf001, "log_messages.parquet"), os.path.join(scratch, "in"), 3)
    got = {(r.topic, r.partition, r.offset, r.detail) for r in
           streams.failure_alert_monitor(spark, sf001, src, 1).collect()}
    plain = {(r.topic, r.partition, r.offset, None) for r in logs.alert_each_failure(spark, sf001).collect()}
    detail = {(r.topic, r.partition, r.offset, r.detail) for r in logs.alert_failure_with_detail(spark, sf001).collect()}
    assert got == plain | detail
