"""Operators that prepare text, token and embedding tables for model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
