"""Text preprocessing for language model training: filtering, deduplication, mixing, packing and search.

Documents are rows with `doc_id` and `text` columns. Words are delimited by ASCII whitespace.
Nothing else in the library depends on this package.
"""
