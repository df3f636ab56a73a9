"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring, packing and archiving.

Nothing else in the library depends on this package. Unless an operator documents otherwise, words are delimited by
ASCII whitespace and null text is treated as an empty string.
"""
