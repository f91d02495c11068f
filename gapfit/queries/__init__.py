"""Predefined queries over a directory of housing and restaurant tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; any side outputs are written to the shared
work directory. Queries that can be expressed in DuckDB SQL have a matching ``..._SQL`` constant,
and the tests compare the two results.
"""
