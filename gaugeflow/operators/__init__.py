"""DataFrame -> DataFrame operators of the log-to-metrics jobs."""
