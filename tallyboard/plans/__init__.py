"""Reports and analyses implemented as DataFrame transformations.

Each module ends with ``*_query(spark, data_dir)`` functions, which run a plan on the tables in a
data directory and return monetary values as doubles. ``sql/`` contains equivalent SQL for tests.
"""
