"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames with its own general
interface, and a thin query that runs it on a folder of tables.
"""
