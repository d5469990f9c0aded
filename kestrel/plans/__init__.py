"""Jobs: each binds the tables of a data folder to operators.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  Modules also hold, beside each job, the SQL that states its result
over the same tables for an independent engine, where SQL can state it.
"""
