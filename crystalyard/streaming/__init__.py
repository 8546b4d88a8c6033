"""Structured Streaming jobs that process new files as they land in the response tables.

Each call processes the files that have landed since the last call with the same workspace and returns the
current state of the job's table. If the ``Pace`` has an interval, the job runs continuously instead.

Responses can arrive arbitrarily late and duplicates arbitrarily far apart, so no watermarks are used:
state is kept in RocksDB or in persisted tables and is never evicted. Each micro-batch writes only the rows
it changed, and the writes are idempotent, so a job can be safely stopped at any time.
"""
