"""Prepare text for training language models: extract, filter, deduplicate, decontaminate, redact and tokenize.

Every operator takes a DataFrame and returns it with additional columns. All operators follow these rules:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Each input row produces exactly one output row. Ids may be null or duplicated, and empty input gives empty output.
- Other columns pass through unchanged, except that an added column replaces an existing one with the same name.
"""
