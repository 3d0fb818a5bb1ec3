"""Incrementally maintained tables.

Each class provides ``read()`` and ``apply(df, load)``, which can be used as a streaming batch sink or called once per
daily load. Applying a load is idempotent, and an interruption at any point leaves the previous state readable.
"""
