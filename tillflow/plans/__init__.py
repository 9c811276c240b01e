"""Job entry points. Each takes a SparkSession and an input directory, runs the job and returns its result.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module; the tests compare the two.
"""
