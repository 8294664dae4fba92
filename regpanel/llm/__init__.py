"""Operators that turn a document corpus into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the corpus
tables of a folder. Texts are scanned whole, in Arrow batches inside Spark tasks.
"""
