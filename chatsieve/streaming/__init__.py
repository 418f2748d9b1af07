"""Structured Streaming jobs.

Each job takes an input stream, a sink, and a `progress` directory for its checkpoint and state, and
returns the started query. Without an `interval` it processes the available data and stops; with one,
such as "30 seconds", it keeps running on that trigger interval. A job restarted with the same
directories resumes from its checkpoint.

No job sets a watermark, because late data must be processed regardless of its delay. State is
therefore kept in tables rather than in the executors' state store, where it would grow without
bound. Each micro-batch reads only the state that it can affect.
"""
