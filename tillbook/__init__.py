"""tillbook: budget-ledger analytics, batch changes and streaming on Apache Spark.

Reports over every budget at once, batch application of form posts to whole
ledger tables, data-quality checks, and Structured Streaming jobs, all written
as DataFrame plans.  See the README for the list of jobs.
"""

__version__ = "0.1.0"
