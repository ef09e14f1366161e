"""Operators that prepare text for training language models.

Each takes DataFrames and the names of its input columns. Other columns are ignored, so their names cannot collide
with an operator's internal columns. ``queries`` applies every operator to a directory of tables.
"""
