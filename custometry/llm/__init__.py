"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, vectors or web
captures; ``jobs`` applies them to the tables of a data folder. Operators read
only the columns they are told about, so further columns never clash.
"""
