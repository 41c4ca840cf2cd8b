"""Column expressions: pure functions from Columns to Columns, no actions.

They compile to JVM expressions, so they stay inside whole-stage code
generation wherever they are used.
"""
