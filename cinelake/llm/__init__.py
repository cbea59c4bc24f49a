"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a thin job taking ``(spark, tables)`` that applies it to
the standard tables. Shared helpers: ``storage`` (staged tables on shared
storage), ``words`` (vectorised word hashing) and ``components``
(distributed connected components).
"""
