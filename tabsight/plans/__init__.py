"""Named jobs over the shop, price, clinical, vector, matrix, memo and workbook tables.

Each job is a function ``job(spark, tables_dir, out_dir=None)`` that reads the raw
tables it needs from ``tables_dir``, returns its result as a DataFrame and, where the
job produces tables for others to use, writes them below a fresh run folder of
``out_dir`` (default: the session's shared work folder).
"""
