"""Predefined queries. Each takes a SparkSession and a season directory and returns a DataFrame.

They are thin wrappers that pass the season's tables to ``analytics``, ``models``, ``jobs`` and
``streaming``. Queries that write data take an ``output`` directory, defaulting to a scratch one.
The adjacent ``.sql`` files are reference implementations in plain SQL; see ``statements``.
"""
