"""Municipal finance jobs built from the generic operators.

A job is a function that takes `(spark, input_dir)` and returns a DataFrame. Jobs that write output
also take `root`, the output directory, which defaults to a new scratch directory.
"""
