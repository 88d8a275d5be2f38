"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: filtering web addresses,
removing benchmark questions, formatting conversations, reading and writing
web archives, sharding, packing token windows, exact top-k search, language
identification, and exact and near duplicate removal. ``jobs`` applies them to
a folder of stored tables.
"""
