"""Operators that turn a raw text corpus into training data for language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies each
one to whole tables with its production parameters.
"""
