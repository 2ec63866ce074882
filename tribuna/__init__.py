"""tribuna: Spark jobs for a legislature's open data.

The package lands raw API records, cleans them into typed tables, models them
as dimensions, facts and bridges, and computes spending, caucus, voting and
inquiry analytics. Every transform is a plain DataFrame function; the jobs in
``tribuna.jobs`` wire them to stored tables, a run ledger and a warehouse.
"""

__all__ = ["session"]
