"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and reads only the id and text
columns it is told about, so extra columns never clash with its own. A null
text counts as an empty one.
"""
