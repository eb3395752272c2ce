"""Predefined queries: functions of ``(spark, data_dir)`` that run with the default settings.

``data_dir`` contains the input tables as Parquet. Queries that write tables use a new directory
under the session's checkpoint directory and return the written data. To customise the settings or
the output directory, call the underlying job or use the CLI.
"""
