"""Ready-made queries over the store's tables. Each takes a session and the folder that holds the tables.

Queries that store something write it to a new path in the session's shared folder, unless given an ``output``.
Beside each module, a ``*_sql`` module states the same results in plain DuckDB SQL, which the tests compare with.
"""
