"""Column expressions: calendar parts, deterministic time features and error terms.

Every function returns a ``Column`` built from Spark SQL functions, so it stays inside whole-stage
code generation and works the same in batch and streaming plans.
"""
