"""Column expressions shared by the batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's built-in functions,
so the work stays inside the JVM and whole-stage code generation.
"""
