"""Preparing text corpora for language-model training: cleaning, deduplication and packing.

Every module holds one operation on a table of documents. Functions take DataFrames and
column names, and return DataFrames; the ``*_report`` functions take ``(spark, root)`` and
run an operation over a whole stored table.
"""
