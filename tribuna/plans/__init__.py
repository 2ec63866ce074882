"""Pure DataFrame plans: cleaned tables, dimensions, facts, bridges and marts.

Every function here takes DataFrames and returns a DataFrame. None collects,
writes or reads storage; the jobs in ``tribuna.jobs`` do that.
"""
