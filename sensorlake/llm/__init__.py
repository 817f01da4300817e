"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: near-duplicate detection, packing, quality
scoring, URL rules, source mixing, repeated-passage removal, secret scanning, embedding
deduplication, chat formatting and nearest-neighbour search. ``queries`` applies them to
stored tables with production settings.
"""
