"""Column expressions. Each function takes and returns ``pyspark.sql.Column``.

Everything here compiles to built-in Spark expressions, so it runs inside the
JVM (and mostly inside whole-stage code generation) with no Python per row.
"""
