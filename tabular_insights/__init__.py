"""Batch analytics and predictive modelling on tables, as Spark DataFrame operators.

The package is organised by what the code does:

* ``sources``   - typed readers for landed files and raw feed lines.
* ``functions`` - column expressions (codes, labels, hours, party rules).
* ``operators`` - DataFrame operators: filters, aggregates, shares, dictionaries,
  reports, features, models and evaluation.
* ``plans``     - the ready-made analyses over media spending, flights with
  weather, and basketball statistics, each a function of (spark, tables_dir).
* ``streaming`` - Structured Streaming ingestion with checkpointed restarts.
"""

__version__ = "0.1.0"
