"""Jobs and reports, organized into one package per domain.

In each package, ``queries`` runs them against a data directory, and ``duckdb_sql`` provides independent
reference SQL that the tests use to verify the results.
"""
