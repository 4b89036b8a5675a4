"""Column expressions for dates, rates, names and arrays. All run in the JVM, with no Python UDFs.

Expressions used by most plans are written in SQL, which takes one Py4J call instead of one per operator.
"""
