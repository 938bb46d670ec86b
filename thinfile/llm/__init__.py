"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and mixing.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Other columns may have any
name; an output column overwrites any existing column of the same name.
"""
