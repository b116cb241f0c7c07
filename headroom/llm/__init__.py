"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, a job
function taking ``(spark, data_dir)`` that applies it to the whole input
table. Nothing else in the library imports this subpackage.
"""
