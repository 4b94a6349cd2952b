"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames with a general interface; module
``queries`` applies them to a folder of tables.  Nothing outside this package
imports it.
"""
