"""Operators for building language-model training corpora, as Spark jobs.

Language identification, exact and near deduplication, repeated-passage
removal, tokenization, sequence packing, compressed token files and fixity
audits.  Each operator takes DataFrames and column names, reads only the
columns it needs and returns a DataFrame; :mod:`featureprep.llm.corpus_jobs`
applies them to stored tables.
"""
