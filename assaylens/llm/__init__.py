"""Text preprocessing for language model training: extraction, scoring, deduplication and packing.

Per-document operators are column functions, so they add no shuffle and leave other columns
unchanged. Cross-document operators take a DataFrame with an integer ID column and a text column.
They use only those two, so other columns cannot collide with their internal column names.
All operators treat null text as empty, process text without truncation, give identical texts
identical scores, and return an empty result for empty input.
"""
