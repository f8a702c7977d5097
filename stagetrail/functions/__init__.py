"""Column expressions built from native Spark functions, with no Python UDFs.

An argument annotated `str` is a column name or a SQL expression. Each helper passes Spark a single
complete expression, which keeps plan construction cheap even with dozens of them.
"""
