"""Jobs: each reads the landed tables under a data folder and returns one result.

A job is a function of ``(spark, data_dir)`` composing the operators; jobs that publish
tables or files write them under the cluster's shared folder (``spark.checkpoint.dir``)
unless a target folder is given.
"""
