"""Runnable jobs: each reads the landed tables in a folder, builds its result
with the plans, publishes what its layer publishes, and returns a DataFrame.

Every job function takes ``(spark, tables_dir)`` plus keyword options.
"""
