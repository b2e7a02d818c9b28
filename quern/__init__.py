"""quern: table analytics, ordered series and ML workflows on Spark DataFrames.

Every operator is a plain function from DataFrames (and column names or
parameters) to a DataFrame.  The work stays in Spark: Catalyst plans it,
shuffles distribute it, and nothing unbounded passes through the driver.

Subpackages
-----------
sources    reading tables, CSV, LIBSVM text and file-order positions
functions  column expressions (key normalisation, NaN handling, bands, hashing)
operators  relational, missing-data, statistics, grouping, ordering and series operators
ml         feature preparation, model fitting, evaluation and tuning on ``pyspark.ml``
streaming  Structured Streaming jobs over rating events
plans      ready-made jobs over the project tables, one function per job
"""

__version__ = "0.1.0"
