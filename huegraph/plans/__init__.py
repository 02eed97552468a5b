"""End-to-end jobs.

Each job is a function ``job(spark, tables_dir, ...)`` that reads the input
tables from ``tables_dir``, runs one piece of work and returns its result as
a DataFrame. Jobs whose work includes writing (text histograms, stored
partials, snapshots) take an output folder; without one they write into a
fresh folder under the session's shared work root and return the rows read
back from what they stored. Where a job has a ``*_SQL`` constant beside it,
that SQL states the same result over the input tables and is used by the
tests as an independent oracle.
"""
