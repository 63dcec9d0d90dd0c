"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or conversations and
the job that applies it to a folder of Parquet tables.  Operators name the
columns that they read, select only those, and treat a NULL text as empty, so
further columns, whatever their names, never reach their work.
"""
