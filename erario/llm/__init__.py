"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame and returns it with result columns added. Input columns are preserved unless
a result column of the same name overwrites them. ``erario.llm.queries`` applies the operators to
stored corpus tables. Nothing else in ``erario`` depends on this package.
"""
