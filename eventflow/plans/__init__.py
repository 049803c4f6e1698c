"""The jobs: each is a function of a Spark session and a tables folder that
returns a DataFrame.  ``log_queries`` (decoding, cleaning, history, log
health), ``pin_analytics`` (reports and sketches), ``ingest`` (validation
and publishing), ``landing`` (drain, scans, upkeep of the bucket),
``serving`` (serving-table maintenance), ``streams`` (streaming jobs run to
completion), ``graph_jobs`` and ``learning``."""
