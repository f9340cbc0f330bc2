"""Operators that turn a web crawl into training data: filter, deduplicate, mix, count and pack.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, empty input produces empty output, and output
columns overwrite input columns of the same name. Nothing else in the library depends on them.
"""
