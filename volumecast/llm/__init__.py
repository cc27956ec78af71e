"""Preparation of text corpora for training language models: duplicate removal,
filters, scoring and tokenization of a table of documents (doc_id, text, ...)."""
