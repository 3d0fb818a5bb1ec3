"""Named queries: each takes a SparkSession and the archive directory, runs one job with its default settings and
returns the result.

They are the simplest way to run a job, and show how to configure it with your own paths and settings. A job that
persists data takes a ``work`` directory for its outputs and checkpoints, and resumes from it when rerun. Without one,
it starts from scratch in a new directory under ``spark.checkpoint.dir``.

A job whose result depends on batch boundaries specifies how it batches the archived table. Given a ``live`` stream of
that table's rows, or a ``channel`` of messages, it reads from that source instead, using the source's micro-batches.

Where a result can be expressed in SQL, a ``.sql`` file of the same name next to the query provides a DuckDB reference
implementation, which the tests compare the query against.
"""
