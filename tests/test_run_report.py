"""The report of one run of the four analytics."""

import os

from msgflow import jobs
from msgflow.plans import correlation, inbound, run_report, volume
from msgflow.sources.tables import load_table


def test_figures_agree_with_the_jobs(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    figures = {r.job: tuple(r)[1:] for r in jobs.run_report(spark, odd_dir, out).collect()}
    callbacks, messages, mo = (load_table(spark, odd_dir, name) for name in ("callbacks", "messages", "inbound"))
    records = {kind: len({(r.partition, r.offset) for r in callbacks.where(callbacks.type == kind).collect()}) for kind in ("submitted", "delivered")}
    arrived = len({(r.partition, r.offset) for r in mo.collect()})
    days = volume.daily_volume_final(callbacks).collect()
    assert figures == {
        "latest_inbound": (arrived, inbound.latest_inbound(mo).count(), inbound.rejected_inbound(mo).count()),
        "correlate_submissions": (records["submitted"], correlation.correlate_submissions(callbacks, messages).count(),
                                  correlation.unmatched_submissions(callbacks, messages).count()),
        "daily_volume_final": (records["delivered"], len(days), records["delivered"] - sum(r["count"] for r in days)),
        "minute_deliveries": (records["delivered"], correlation.minute_deliveries(callbacks, messages).count(),
                              correlation.orphan_deliveries(callbacks, messages).count()),
    }
    for job, (_, rows, _) in figures.items():
        assert spark.read.parquet(os.path.join(out, job)).count() == rows


def test_every_job_is_listed_for_empty_topics(spark, odd_dir, tmp_path):
    topics = [load_table(spark, odd_dir, name).limit(0) for name in ("callbacks", "messages", "inbound")]
    report = run_report.run_report(*topics, str(tmp_path))
    assert sorted(tuple(r) for r in report.collect()) == [
        (job, 0, 0, 0) for job in ("correlate_submissions", "daily_volume_final", "latest_inbound", "minute_deliveries")]
