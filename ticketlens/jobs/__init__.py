"""Runnable jobs. Each takes ``(spark, data_dir)`` — a session and a folder of source tables
named ``<table>.parquet`` — and returns a DataFrame. Jobs that write (tables, landing data,
checkpoints) do so under the session's checkpoint folder and return what they wrote."""
