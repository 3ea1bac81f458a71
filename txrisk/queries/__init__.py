"""Predefined queries over a directory of tables. Each takes `(spark, data_dir)`.

A query runs a job or an operator with its default settings and returns the result; any job output
is written to scratch space. Each module has a companion `<module>_sql` with an independent
reference implementation of the same queries in DuckDB SQL.
"""
