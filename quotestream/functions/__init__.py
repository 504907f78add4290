"""Column expressions shared by the jobs: clocks, JSON fields and URLs.

Everything here returns a ``Column`` built from Spark's native functions, so it
stays inside whole-stage code generation and works on batch and streaming
DataFrames alike.
"""
