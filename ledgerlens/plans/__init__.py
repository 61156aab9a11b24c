"""Table-level jobs: read the stored tables of a folder and run an operator chain."""
