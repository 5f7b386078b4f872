"""Entry points that run each job or analysis on a lake snapshot: `query(spark, snapshot) -> DataFrame`.

A query that needs storage runs the production job in a scratch lake and reads back the job's output,
so a team can try the whole library on exported data without touching its own lake.

Where a result can be specified exactly, a constant next to the query holds reference DuckDB SQL over the
snapshot's tables. The tests check each query against its reference SQL.
"""
