"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents. ``jobs`` applies them to the
stored tables of a folder. Heavy per-character work runs in numpy on Arrow batches; Spark
partitions, shuffles and stores everything that grows with the corpus.
"""
