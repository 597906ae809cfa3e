"""Spark-native analytics for job postings.

Postings land from a job board, a language model (or fixed rules) extracts
skills, salary, seniority and working terms from their text, employers are
matched against a register of licensed visa sponsors, and analytic marts and
dashboard queries are answered as lazy DataFrame plans.

Subpackages:

* ``functions`` -- Column expressions (text cleaning, keys, rounding, reply parsing).
* ``sources``   -- typed readers and writers for stored tables, landed inputs and CSV.
* ``operators`` -- DataFrame -> DataFrame transformations (marts, reports, checks, ...).
* ``plans``     -- jobs of ``(spark, data_dir)`` that read tables and run operators.
* ``streaming`` -- Structured Streaming versions of ingest, flagging and counters.
"""

__version__ = "0.1.0"
