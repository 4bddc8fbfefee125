"""Jobs that prepare text corpora for training language models.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding).  Operators take DataFrames and parameters; the jobs
in :mod:`posada.llm.queries` apply them to a folder of tables.
"""
