"""Feature engineering and regression models for the closing price.

The stages mirror an MLlib pipeline: index, one-hot encode, assemble, scale, select and regress. MLlib collects
and broadcasts each fitted stage in full, but with one dimension per ticker the fitted stages grow with the data.
They are therefore kept as DataFrames, fitted with aggregations and applied with joins.
"""
