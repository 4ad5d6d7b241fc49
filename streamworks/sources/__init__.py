"""Readers for landed tables, topics, databases, documents, REST feeds and objects."""
