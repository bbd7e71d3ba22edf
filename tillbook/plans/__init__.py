"""Query-level jobs ``job(spark, folder)`` and the writers that persist their results.

Each module keeps, beside its jobs, ``*_SQL`` statements of the same results
over the same tables, used by the tests as an independent check.
"""
