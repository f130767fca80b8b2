"""Jobs and reports by domain: ``cricket``, ``intake`` (transaction file ingestion) and ``ledger``.

Modules contain DataFrame transformations. Each domain's ``queries`` module binds them to the
tables in a data directory, and its ``sql`` directory contains the equivalent DuckDB SQL queries.
"""
