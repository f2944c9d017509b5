"""Structured Streaming forms of the stateful jobs.

* :mod:`eventlens.streaming.feed` lands a table as a file stream in arrival
  order and runs a query over it with restarts from its checkpoint.
* :mod:`eventlens.streaming.state` keeps per-micro-batch state tables for
  ``foreachBatch`` jobs, so a replayed batch recomputes the same result.
"""
