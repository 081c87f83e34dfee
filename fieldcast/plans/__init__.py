"""Predefined batch queries. Each takes a SparkSession and the directory of the Parquet tables.

A query module's ``*_sql`` counterpart defines equivalent DuckDB SQL, used as a reference in tests.
"""
