"""End-to-end jobs built from the readers and operators.

Jobs that read stored tables take ``(spark, data_dir)``, where ``data_dir`` contains one
``<table>.parquet`` per table in `tabwright.schema`. Jobs that write also take an ``output`` folder,
which defaults to a new one under ``spark.checkpoint.dir``. The ``*_sql`` modules contain the DuckDB
reference queries that the tests compare job results against.
"""
