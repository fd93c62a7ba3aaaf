"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`quarry.llm.queries`
applies them to whole tables of documents, pages and embeddings.  Nothing else in
the library imports this package.
"""
