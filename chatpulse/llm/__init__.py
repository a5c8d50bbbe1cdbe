"""Operators that turn stored documents into language-model training data.

Every operator takes and returns DataFrames. The last function of its module
applies it to the stored tables.
"""
