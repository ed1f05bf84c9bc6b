"""Ready-to-run queries and jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir, ...)`` and returns a
DataFrame (the job functions also write their tables). The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the tests
compare the two.
"""
