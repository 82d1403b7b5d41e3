"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries call the operators and jobs with default parameters. Any output is written to a new directory
under ``spark.checkpoint.dir``; call the job in :mod:`landloom.plans` directly to set the output path.

Each ``_SQL`` constant is a DuckDB reference implementation of the preceding query, written for clarity
rather than scalability. The tests compare their results.
"""
