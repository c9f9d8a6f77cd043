"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a bigint ``doc_id`` column and a string ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and null ids are preserved and sort last;
- each input row, including duplicates, produces one output row, and empty input produces empty output;
- extra columns are ignored regardless of name, and operators that filter or rewrite documents pass them through.

No other part of the library imports this package.
"""
