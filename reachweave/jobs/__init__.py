"""End-to-end batch jobs that read input data and write output tables."""
