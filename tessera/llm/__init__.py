"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies them with
production settings to the tables of a folder. Operators take a DataFrame and the names of its
id and text columns, read no other column, and treat a NULL text as empty.
"""
