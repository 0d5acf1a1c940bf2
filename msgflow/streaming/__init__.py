"""Structured Streaming forms of the jobs.

Every ``start_*`` function starts one or more streaming queries and returns
them; every query has its own checkpoint folder, so a stopped job resumes
where it left off.  Outputs are exactly-once: append results go to file
sinks (whose commit log skips replayed batches), and updated results go
through ``foreachBatch`` into batch-keyed tables, where a batch id is
written once and marked done, so a replayed batch adds nothing.
``published_*`` functions read the newest row per key from such a table.
"""
