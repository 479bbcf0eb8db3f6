"""Predefined queries: each takes a SparkSession and an input folder and returns a DataFrame.

Queries are thin wrappers around the library's operators and jobs. The input folder is never
modified; jobs that write tables get a new warehouse in the cluster's shared folder. Days, intervals
and similar options are keyword arguments, with default values in ``defaults``.

Queries expressible in plain SQL have a reference implementation in ``sql/<name>.sql``; see
``definitions``.
"""
