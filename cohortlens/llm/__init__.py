"""Operators for preparing text and vector corpora for language-model training.

Every operator is a DataFrame function; ``queries`` applies each to a folder of tables.
"""
