"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and sharding.

Nothing else in the library depends on this package. ``queries`` binds the operators to the tables of a data folder.
"""
