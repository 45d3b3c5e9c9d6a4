"""Named jobs.  Each query is an operator on ``CleanTables`` (or landed
tables) plus a ``*_job(spark, data_dir)`` wrapper that reads the landed
tables from ``data_dir`` and runs it."""
