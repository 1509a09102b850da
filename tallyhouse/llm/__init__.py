"""Corpus preparation for language model training: archives, text extraction, filtering, deduplication and packing.

Operators read either `doc_id` (an integer) and `text`, or `page_id`, `url` and `html`. Unless an operator is
documented to pass other columns through, it ignores them, so their names can't collide with its own. Nothing else
in the library depends on this package.
"""
