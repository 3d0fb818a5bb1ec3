"""Structured Streaming jobs. Each is built as a ``Job``, which the caller then drains or starts."""
