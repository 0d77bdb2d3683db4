"""trueup: period-close reconciliation and data profiling on Spark.

The library compares staging feeds with warehouse snapshots for an accounting
period (control totals plus the keys that disagree, exactly or within a
tolerance), and profiles and explores the tables those audits depend on.
Every job is a function from a SparkSession and a tables folder to a lazy
DataFrame built from Spark's own operators, so Catalyst can prune columns,
push filters into the Parquet scans and choose join strategies at run time.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
