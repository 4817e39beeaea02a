"""Text corpus preprocessing for language model training.

The operators extract text from web archives, detect PII, filter toxic and contaminated documents,
remove duplicates and boilerplate, count tokens and pack them into sequences. ``jobs`` applies each
operator to a directory of corpus tables. The rest of the library does not depend on this package.
"""
