"""Named queries. Each takes a session and a directory of Parquet tables, and returns a DataFrame.

A query module's companion ``<module>_sql`` holds the equivalent DuckDB SQL, where one exists.
"""
