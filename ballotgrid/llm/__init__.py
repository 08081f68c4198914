"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

Each operator takes a DataFrame with the columns it documents, usually `doc_id` and `text`. Unless noted
otherwise, it preserves all input rows and columns and appends its output columns. An output column replaces
an input column of the same name; no other names are reserved. Null text is treated as an empty string.
"""
