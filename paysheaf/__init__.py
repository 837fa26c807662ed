"""paysheaf: retail payroll and product-rule jobs on Spark DataFrames.

The package computes yearly sales metrics, monthly settlements with tenure and
education allowances, an error log of failed rate lookups, and the effects of a
product catalogue change feed (weekday guard, catalogue versions and sales-based
repricing of receipt lines), as batch or streaming Spark jobs.

Layout:

* ``sources``   declared schemas, table readers and the versioned table store
* ``functions`` reusable column expressions and distributed ordered scans
* ``operators`` pure ``DataFrame -> DataFrame`` building blocks
* ``plans``     jobs that read tables from a folder, run operators and write results
* ``streaming`` Structured Streaming versions of the change feed and sales rollups
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
