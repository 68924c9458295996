"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from deskline.plans import feed_jobs, issue_jobs
from deskline.streaming import threads

JOBS = [feed_jobs.thread_tickets, feed_jobs.order_work_queue, issue_jobs.correlate_tickets,
        issue_jobs.subject_match_components, issue_jobs.top_related_issues, threads.stream_correlate]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_one_or_many_partitions(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(tuple(r) for r in job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
