"""Analytics reports, exposed as functions of ``(spark, data_dir)``.

``data_dir`` is either a folder of raw tables, which are cleaned on read, or the output folder of
the ETL job, which is already cleaned. Most reports have a matching ``<NAME>_SQL``: an independent
DuckDB reference query over the raw tables that is not designed to scale. The tests compare each
report with its reference query.
"""
