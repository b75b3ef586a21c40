"""Lending ETL, data quality and ETL-estate analytics on PySpark.

Every job is a function ``job(spark, source, ...)`` that reads its input tables from the ``source``
directory and returns its main result as a DataFrame. Jobs that write output also take a
``target`` directory; see :class:`lendflow.sources.warehouse.Warehouse`.
"""

__version__ = "0.1.0"
