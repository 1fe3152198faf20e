"""Structured Streaming jobs that monitor incoming results and lot reports.

Each `start_*` function writes its output and checkpoint to a single store and returns the running
query. Restarting on the same store resumes with exactly-once semantics. By default a job processes
all available data and stops; set `every` to a trigger interval, such as "10 minutes", to keep it
running.

Jobs that join to static tables keep their state in the store rather than in a stateful operator:
Spark disables adaptive query execution for stateful streams, which also disables skew handling.
"""
