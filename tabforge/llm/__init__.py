"""Preparing text for language-model training: tokens, duplicates, mixing,
personal data, links, toxicity, quality and chat templates, each as a Spark
job over a table of documents, pages, vectors or conversations.

Operators read only the columns they are told to read, so other columns of
the input never clash with the names they return.
"""
