"""Jobs: each reads the landed tables from a folder and returns a DataFrame.

Job functions take ``(spark, tables_dir)``; layers they must store go to the
session's layer store (see :func:`downside.session.store_root`), in a folder
of their own per input folder.
"""
