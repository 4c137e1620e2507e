"""Named queries over a folder of landed tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Where a query's result can be
stated in plain SQL, a reference SQL constant sits beside it; the tests run
that SQL in DuckDB over the same tables and compare.
"""
