"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

They connect the directory's tables to the library's operators and jobs. Dates and pages are
additional parameters with defaults. A query that writes data reads it back and returns it. If no
`output` is given, it writes to a scratch directory that exists until the process exits.
"""
