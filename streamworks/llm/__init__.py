"""Preparation of training text at scale: filtering, de-duplication, encoding, packing and scoring.

Each module holds one operator with its own general interface. Nothing else in
the library imports this package.
"""
