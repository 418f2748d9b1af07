"""Data sources and sinks: stored tables, logs and the shared scratch directory."""
