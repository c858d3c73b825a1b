"""Operators that prepare text and embedding collections for language-model training.

Every operator is a function of DataFrames with its own parameters; ``queries``
applies each one to the tables of a catalog folder with production settings.
"""
