"""Predefined queries and jobs. Each takes `(spark, location, **options)` and returns a DataFrame.

`location` is the directory containing the tables. Jobs that also write tables publish them to
`output`, or to scratch space if it is not set. The `sql` folder holds plain SQL reference
implementations of most queries, which the tests run on a separate engine.
"""
