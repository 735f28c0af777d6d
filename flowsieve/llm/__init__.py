"""Text corpus preparation for language model training.

The operators filter, deduplicate, decontaminate, count, format and pack documents, and mine their
spellings and phrases. Unless documented otherwise, each takes a DataFrame with `doc_id` and `text`
columns, treats null text as empty, and does not read or modify other columns, regardless of their
names. Nothing else in the library depends on this package.
"""
