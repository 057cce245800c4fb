"""wattscore: forecast accuracy analytics for energy portfolios on Apache Spark.

The package scores hourly generation forecasts against metered output.  It
unpacks nested day documents into time series, rebuilds the planned
availability that was known at each day-ahead and intraday planning cutoff,
scales and caps forecasts with it, and publishes a 32-column accuracy report
whose time windows can be restated atomically.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
