"""Predefined queries: functions of ``(spark, tables_dir)`` over a directory of listing tables.

Queries that write output use a new workspace (see ``rooftally.runtime.make_workspace_path``) and
leave ``tables_dir`` unmodified. Each ``*_sql`` module holds the equivalent DuckDB SQL for its
sibling module, which the tests use as a reference implementation.
"""
