"""Preparing text, chat and embedding tables for training: cleaning, de-duplication, mixing, packing.

Each module holds one operator with its own general interface; ``jobs`` applies the operators to the
tables ``documents``, ``conversations``, ``embeddings`` and ``labels`` with production parameters.
"""
