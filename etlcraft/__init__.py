"""etlcraft: composable PySpark operators and the data jobs built from them.

The library turns scraped place records, review files, indicator downloads and
sales seeds into cleaned tables, rankings, marts, metrics and data-quality
reports.  Every operator is a function from DataFrames (or Columns) to a
DataFrame (or Column); the jobs in :mod:`etlcraft.plans` compose them.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "session"]
