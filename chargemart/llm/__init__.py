"""Prepare text for language model training: filtering, deduplication, decontamination, tokenization and archiving.

Nothing else in the library depends on this package.
"""
