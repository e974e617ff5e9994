"""Prepare a text corpus for language model training: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. They all
follow these rules, and each documents its own additional edge cases:

- Null text is treated as empty. Texts of any length are processed without truncation.
- A *word* is a maximal run of characters other than ASCII whitespace (space, and tab through
  carriage return).
- Empty input gives an empty result with the usual schema.
- When an operator returns its input columns, an output column replaces any input column with the
  same name. All other columns pass through unchanged, regardless of their names.
- Results depend on the data and the seed, never on row order, partitioning or task retries.
"""
