"""Named queries that only read. Each takes a session and an input folder and returns a DataFrame.

Beside each module, `*_sql.py` states the same results in plain DuckDB SQL, which the tests compare
them with.
"""
