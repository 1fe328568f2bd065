"""Jobs: each reads the landed tables under a data folder and returns the result as a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write keep their outputs in a fresh folder under the
session's checkpoint root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
