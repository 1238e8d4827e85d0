"""Operators that turn raw text into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a `text` column,
and returns each input row with result columns added. A result column replaces an input column of the
same name; all other columns pass through unchanged, regardless of name. Empty input returns an empty
DataFrame with the same result columns.
"""
