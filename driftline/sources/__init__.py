"""Readers for message topics, archived tables and sharded databases."""
