"""Jobs over the catalog: each takes (spark, base folder) and returns a DataFrame.

The base folder holds one Parquet dataset per table (``points``,
``point_files``, ``feed_lines``, ``runs``, ...).  The functions here fix the
parameters of the standard reports; the operators they call take any values.
"""
