"""The data jobs of each domain, composed from the operators.

Each module has DataFrame-level functions (inputs in, result out) and job
functions of ``(spark, tables_dir)`` that read the stored source tables from
a folder and run the job end to end.  SQL for DuckDB stating the expected result, where a
query's result can be stated in plain SQL, sits beside the job as a
``*_SQL`` constant.
"""
