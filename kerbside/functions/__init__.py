"""Column expressions as Spark SQL fragments, for use with ``selectExpr`` and ``expr``.

Every function takes and returns SQL strings, so cleaning and casting a 25-column dataset takes one
JVM call instead of thousands. Results do not depend on the session time zone or on ANSI mode.
"""
