"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface: a function of DataFrames that
returns DataFrames, at any size of corpus. `handover.llm.queries` applies them to the
tables `documents`, `pages` and `labels` of a folder.

Texts count as sequences of words, runs of characters other than ASCII white space
(space and U+0009 to U+000D). Where an operator lower-cases, it changes A-Z only.
Nothing else in the library imports this subpackage.
"""
