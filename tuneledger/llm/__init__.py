"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface and a function
``(spark, source) -> DataFrame`` that applies it to the tables of a folder.
"""
