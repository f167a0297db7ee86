"""Whole jobs over a folder of stored tables.

Every public function here takes ``(spark, tables_dir, ...)`` with keyword
parameters that have working defaults, reads the tables it needs, and
returns a DataFrame.  Jobs that write (staging appends, dimensions, the
model registry) write below a fresh run folder under the session's shared
warehouse root unless a ``warehouse`` folder is passed in.
"""
