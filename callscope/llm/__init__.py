"""Operators that prepare text corpora for training language models.

Cleaning, language identification, near-duplicate and passage removal,
benchmark decontamination, chat formatting, URL filtering, token counting,
sequence packing and sharding. Each module holds one operator on DataFrames;
``jobs`` applies them to the stored tables. Nothing outside this package
imports it.
"""
