"""Prepare training data for language models: extract, score, deduplicate, mix and encode texts.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this subpackage.
"""
