"""Operators that turn raw documents and web pages into language-model training data.

All operators handle edge cases as follows; individual docstrings describe any specifics:

- Null text is treated as empty. Texts of any length are processed without truncation.
- IDs are integers. Rows with null or duplicate IDs are processed like any other.
- Extra input columns never affect an operator. When they are passed through, an output column
  overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
