"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise:

* null text is treated as an empty string, and every text is processed in full, regardless of length;
* each input row produces one output row, so duplicates are preserved and empty input gives empty output;
* other columns pass through, unless replaced by a result column with the same name.
"""
