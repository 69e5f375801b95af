"""End-to-end jobs: read the tables, run the operators and write the results."""
