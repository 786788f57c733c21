"""Predefined queries over a dataset directory, each a function taking ``(spark, data_dir)``.

Queries that modify a table run on a copy in a new workspace and leave the dataset unchanged.
The ``*_sql`` modules provide equivalent DuckDB SQL to verify the results independently.
"""
