"""Corpus preparation for language-model training: archiving, extraction, filtering, deduplication and tokenization.

Operators take DataFrames of documents (``doc_id``, ``text``) or of pages (``page_id``, ``url``, ``html``). Each
module ends with a query function that takes ``(spark, data_dir)`` and applies its operator to a whole table. Nothing
else in the library depends on this package.
"""
