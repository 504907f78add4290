"""Jobs: each reads the stored tables it needs from a tables folder, runs the
operators and returns (or writes) the result. Every job takes
``(spark, tables_dir)`` plus keyword parameters with the production defaults.
"""
