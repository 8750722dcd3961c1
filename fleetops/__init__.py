"""fleetops: fleet operations analytics on Spark.

Status snapshots, configuration documents, inventory dumps, key-value
changelogs, logs and metric samples from many cluster deployments are turned
into DataFrames that answer operational questions: which deployments are
ready, what configuration is in effect, which resources are missing, which
backups expire, which series went stale.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the data.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
