"""Column-expression building blocks shared by the stages.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside the JVM (most of them inside whole-stage codegen).
"""
