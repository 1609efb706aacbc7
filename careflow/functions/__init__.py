"""Column expressions shared by the measure stages.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it runs inside whole-stage codegen.
"""
