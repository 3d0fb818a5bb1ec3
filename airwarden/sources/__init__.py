"""Data sources and sinks: the archive, message channels, rule files and stored tables."""
