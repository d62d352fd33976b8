"""Operators that prepare text corpora for training language models.

Each module holds one operator, written as a Spark job over a table of
documents (``doc_id``, ``text``) or web pages, plus the function of
``(spark, tables)`` that applies it to a folder of tables.  Nothing outside
this subpackage depends on it.
"""
