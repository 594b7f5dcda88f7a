"""Web text preprocessing for language-model training: scoring, filtering, deduplication and tokenization.

Every operator takes a DataFrame and the names of its input columns. Unless documented otherwise, it
preserves all input rows, including duplicates, and appends its results as new columns, overwriting any
existing column of the same name. ``jobs`` applies the operators to the tables in a data directory.
"""
