"""Ready-to-run reports and jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``, reads the named Parquet
tables below ``data_dir`` (feed_lines, feed_files, cell_store, cell_writes,
job_runs, range_plans) and returns a DataFrame.  Functions that run a job
write its tables to a fresh folder below the session's checkpoint folder and
return what the job left visible there.
"""
