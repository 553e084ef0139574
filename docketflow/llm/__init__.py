"""Corpus preparation for language-model training: counting, cleaning, mixing and sharding documents.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
"""
