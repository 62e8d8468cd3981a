"""Runnable jobs: each function takes (spark, tables_dir) and returns its result DataFrame.

``tables_dir`` is a folder of Parquet tables named ``readings``,
``production``, ``rate_tests``, ``wells``, ``status_codes``,
``dp_examples``, ``rate_examples``, ``failure_examples`` and
``zoom_requests``. Where a job has a DuckDB statement stating its result over
the same tables, the statement sits beside the job as a ``*_SQL`` constant.
"""
