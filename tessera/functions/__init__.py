"""Column-expression rules: each function maps Columns to a Column.

They compile to built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""
