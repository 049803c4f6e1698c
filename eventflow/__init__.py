"""eventflow: Spark jobs for a pin-event pipeline.

Request bodies are validated against the event contract and published to a
message log; the log is drained into a landing bucket and streamed into a
serving table; one set of cleaning rules serves every path; analysis jobs
report on categories, pins, tags and the health of the log.

Subpackages: ``functions`` (Column rules), ``operators`` (DataFrame
operators), ``sources`` (log, bucket, tables, sinks), ``streaming``
(Structured Streaming jobs) and ``plans`` (the jobs, each a function of a
Spark session and a tables folder).
"""
