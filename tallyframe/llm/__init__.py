"""Preparing text collections for language-model training.

Each module holds one operator and the job that applies it to a folder of tables.
"""
