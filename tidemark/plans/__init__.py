"""Jobs: each binds operators to a folder of input tables.

A job function takes ``(spark, folder)`` and returns the result DataFrame;
jobs with side outputs also offer a ``*_outputs`` form returning every
named output. ``*_SQL`` constants beside a job state what it returns
in DuckDB's dialect over the same tables, for tests.
"""
