"""Prepare text corpora for language-model training: extraction, filtering, deduplication, scoring and tokenization.

Operators take and return DataFrames. They read only the columns they specify, so extra columns never cause name
collisions, and they treat null text as empty. The rest of the library does not depend on this package.
"""
