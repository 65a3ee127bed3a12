"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents: tokenising, packing,
quality rules, language and toxicity models, and the removal of repeated text.
Operators take DataFrames and column names; the functions of
``(spark, data_dir)`` apply them to the ``documents`` table of a folder.
"""
