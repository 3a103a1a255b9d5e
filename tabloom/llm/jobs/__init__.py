"""Jobs that run the corpus operators on a directory of tables."""
