"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this subpackage depends on it.
"""
