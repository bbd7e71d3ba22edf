"""Ledger operators: DataFrame functions over a :class:`tillbook.schema.Ledger`.

* ``reports``     -- overviews, headers, listings per budget or category
* ``spend``       -- spending per category, the aggregate reports start from
* ``positions``   -- numbering rows within groups without a hot task
* ``like_join``   -- joining LIKE patterns to names without a cross join
* ``lookups``     -- resolving typed names to users and budgets
* ``quality``     -- required, unique, reference and bounds checks
* ``quarantine``  -- loading a snapshot into clean rows and quarantined reasons
* ``posts``       -- reading and validating raw form posts
* ``changes``     -- batches of adds, edits, deposits, clears and deletes
* ``sequenced``   -- post kinds interleaved in arrival order
"""
