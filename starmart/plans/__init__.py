"""Batch jobs and reports for the sales model, one package per subject area.

In each package, ``queries`` runs the jobs on a directory of tables, as ``query(spark, location)``. Queries never modify
that directory: jobs that write use a copy in scratch storage. ``sql`` holds the equivalent queries in plain SQL.
"""
