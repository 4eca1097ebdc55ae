"""Operators for preparing training text: clean, deduplicate, label, pack and archive documents.

Each module holds one operator and the job that applies it to a folder of tables. The
operators take and return DataFrames. They read only the columns they name, so a table
may carry further columns of any name.
"""
