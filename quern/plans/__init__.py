"""Ready-made jobs over the project tables.

Each job is a function ``(spark, tables_folder, **parameters) -> DataFrame``
that reads its tables from ``<tables_folder>/<table>.parquet``.  Where SQL can
state a job's result, a DuckDB statement sits beside it as a ``*_SQL``
constant and the tests compare the two.

Modules: ``prices`` (daily quotes), ``sales`` (sales by representative),
``firms`` (companies and their results), ``ratings`` (movie ratings and
catalogue, streams, ALS), ``passengers``, ``visits`` (ad visits),
``listings`` (shop customers and home listings), ``wholesale``, ``scans``
(tumour scans), ``svm`` (sparse-sample text), ``regression`` (shared linear
model report).
"""
