"""eventlens: keyed event analytics on Spark.

Plain functions over DataFrames for event-time windows, watermarks and
late data, running and count-based aggregates, inactivity timers, window
joins and restartable sinks, plus Spark jobs that ingest landed JSON,
configuration and text files, conform and merge tables and split budgets.
"""

__all__ = ["session", "functions", "sources", "operators", "streaming", "plans"]
