"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and the job that applies
it to the stored tables (``documents``, ``embeddings``, ``pages``, ``labels``).
"""
