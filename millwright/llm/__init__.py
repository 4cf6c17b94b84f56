"""Text preparation for language model training: cleaning, deduplication, scoring, formatting and tokenization.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare documents.
Unless documented otherwise:

- each input row produces one output row, so duplicates are preserved and an empty input produces an empty output;
- null text is treated as empty, and texts are never truncated;
- other columns pass through, but an output column overwrites an input column of the same name.
"""
