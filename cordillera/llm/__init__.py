"""Preparing web text for training: archives, filters, deduplication, tokens and packing.

Each module holds one operator on DataFrames and a function of (spark, folder) that applies it to a
whole table read from `folder`.
"""
