"""Operators that prepare text, conversations and vectors for training models.

Each module holds one operator, from DataFrame to DataFrame; ``queries`` runs
them over the tables of a folder.
"""
