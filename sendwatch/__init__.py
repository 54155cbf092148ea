"""sendwatch: monitoring of e-invoices stuck on their way to the tax authority, on Spark.

The package is organised by what the code is:

* ``sources``   - reading the landed tables, report archives, override files and JDBC sources.
* ``functions`` - Column expressions (connection-string grammar, report names, labels, text rules).
* ``operators`` - DataFrame -> DataFrame building blocks (stuck counts, change-feed episodes,
  routing, range joins, connected components, exact order statistics).
* ``plans``     - end-to-end jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the invoice change feed.

Time is always an argument. All timestamps are compared in UTC; every job pins the session time
zone to UTC before it builds a plan.
"""

__version__ = "0.1.0"
