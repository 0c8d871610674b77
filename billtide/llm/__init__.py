"""Preparing text for language-model training: cleaning, deduplication, mixing and packing.

Each module holds one operator. Operators take DataFrames with an id column and
a text column (``doc_id`` and ``text`` unless named otherwise) and work on whole
texts. ``jobs`` applies them to a folder of tables.
"""
