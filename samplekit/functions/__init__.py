"""Row-level rules as Spark SQL expressions.

Each function takes and returns SQL expression strings, so rules can be composed in f-strings and
passed directly to ``where``, ``selectExpr``, ``spark.sql`` or
:func:`samplekit.functions.sql.named_columns`.
An expression of any size is then sent to the JVM in a single call and runs in generated code.
"""
