"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that publish output also take ``output_dir``; rerunning with the same directory overwrites the job's
previous output. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold the DuckDB SQL reference implementations that the tests compare the jobs against.
"""
