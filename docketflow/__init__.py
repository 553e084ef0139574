"""docketflow: event-sourced case histories on Apache Spark.

Court-case updates arrive as JSON messages. They are validated into an
append-only staging log and folded into a master table that holds one row
per case with time-ordered, duplicate-free histories of procedural states
and claim amounts. On those histories the package provides snapshots,
timelines, workload and progression reports, and audits against the
workflow rules, all as DataFrame jobs.

Subpackages:
    functions   Column expressions (histories, UTC calendar math, payloads).
    operators   DataFrame-to-DataFrame jobs (merge, workflow, audits, ingest).
    sources     Table reads, streaming reads and committed table stores.
    plans       Ready-made queries over a folder of tables.
    streaming   Structured Streaming jobs.
"""

__version__ = "0.1.0"
