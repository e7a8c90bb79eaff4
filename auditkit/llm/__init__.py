"""Operators for preparing text corpora: detection, deduplication, scoring, mixing and packing.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies the operators to the tables of a data folder.
"""
