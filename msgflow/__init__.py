"""msgflow: messaging-traffic analytics on Spark.

Outbound messages, their carrier status receipts (callbacks) and inbound
replies arrive as keyed log topics.  This package turns them into delivery
volumes per pair and day, per-minute delivery counts per sender and country,
the latest inbound time per pair, correlated submissions, lookups on the
published results and operational reports, in batch and as Structured
Streaming jobs.

Layout:
  sources/    topic readers, JSON codecs, sinks and keyed upserts
  functions/  column expressions: keys, instants, day windows
  operators/  reusable DataFrame operators: filters, interval joins,
              chunked running aggregates, lateness rules, metrics
  plans/      the end-to-end batch jobs, DataFrame in, DataFrame out
  streaming/  the streaming forms of the jobs
  jobs.py     every job as a function of (spark, tables_dir)
"""

__all__ = ["jobs"]
