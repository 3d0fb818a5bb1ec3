"""LLM training data preparation: scoring, deduplication, decontamination, mixing and file formats.

The rest of the library does not depend on this package. Its operators share these conventions:

- Documents have an id column and a text column, named ``doc_id`` and ``text`` by default.
- Operators that add columns overwrite existing columns of the same name and preserve all others, regardless of name.
- An empty input produces an empty result with the normal output schema.
- Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
