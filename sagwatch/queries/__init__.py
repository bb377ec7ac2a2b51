"""Job entry points with the signature ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Input files are never modified: jobs write to a new directory under the session's checkpoint
directory. ``catalog`` lists the jobs by name. Each ``*_sql`` module holds the DuckDB reference queries
for the corresponding PySpark module, and the tests compare their results.
"""
