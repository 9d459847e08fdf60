"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in ``selectExpr``, ``where`` or ``expr``.
The same definition therefore serves DataFrame code and SQL users, and a wide projection needs only a few JVM calls.
All of them compile to built-in expressions with code generation; none runs Python on an executor.
"""
