"""Entry points for every job and report: ``query(spark, folder)`` returns a result DataFrame.

``folder`` contains the input tables. A query that wraps a job runs it against a new warehouse in
the session's shared checkpoint folder, and returns the output read back from there. Each module has
a ``*_sql`` counterpart with the equivalent DuckDB SQL, which the tests use as the reference.
"""
