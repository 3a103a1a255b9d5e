"""Readers and writers: tables, CSV text, baskets, databases, images and run outputs."""
