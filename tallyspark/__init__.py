"""tallyspark: retail and clinic operations analytics as Spark DataFrame jobs.

Every operator takes DataFrames (or a bundle of them) and returns a lazy
DataFrame. Nothing collects fact rows to the driver; the heavy lifting is
joins, aggregates and windows that Catalyst plans and Spark distributes.

Sub-packages:

* ``sources``   -- table locations, declared schemas, typed loaders, writers
* ``functions`` -- reusable column expressions and small distributed helpers
* ``operators`` -- the query library (books, shop, clinic)
* ``plans``     -- whole jobs that chain operators and write their outputs
* ``streaming`` -- Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
