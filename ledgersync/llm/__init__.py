"""Corpus preprocessing for language model training.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with a null ID;
- empty input produces an empty result with the usual schema;
- extra columns may have any name, but are overwritten by result columns of the same name.
"""
