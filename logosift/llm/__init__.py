"""Operators for preparing text corpora and embeddings for model training, and the jobs that apply them.

Nothing outside this subpackage imports it.  :mod:`jobs` holds the jobs, one
per operator, as functions of (spark, folder).
"""
