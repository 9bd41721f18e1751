"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, operators treat null text as empty,
return an empty result for empty input, and overwrite any existing column with the same name as an added column.
"""
