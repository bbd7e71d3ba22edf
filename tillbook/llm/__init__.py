"""Operators and jobs that turn raw documents into training data.

Each module holds one operator with a general interface (column names and
thresholds are arguments); :mod:`tillbook.llm.jobs` applies them to the tables
of a folder and returns compact results.
"""
