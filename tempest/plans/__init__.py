"""Jobs over a folder of input tables.

Each public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``{tables_dir}/{name}.parquet`` and returns a lazy DataFrame (or
runs a job and returns its result). Query SQL used as an independent check
of a job sits beside it as ``{job}.sql``, written for DuckDB over the same
raw tables.
"""
