"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A plan reads the stored tables, applies operators or runs a job, and returns a DataFrame. Plans
that write take ``out``, the output lake path, which defaults to a temporary directory.
"""
