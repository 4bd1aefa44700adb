"""Operators that turn text DataFrames into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* Documents have a `text` column, plus an integer `doc_id` when they are compared or ordered.
* Null text is treated as an empty string, and text is always processed in full.
* Output columns overwrite input columns of the same name.
* Empty input produces an empty result with the usual schema.
"""
