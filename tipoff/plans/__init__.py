"""Rerunnable end-to-end jobs that read input directories, chain operators and write results."""
