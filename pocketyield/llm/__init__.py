"""Operators for preparing text corpora: cleaning, deduplication, ranking, mixing and packing.

Every operator takes and returns DataFrames and names the columns it reads, so
extra columns of the input never clash with its own. ``queries`` applies the
operators to a folder of tables.
"""
