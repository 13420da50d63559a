"""End-to-end jobs that chain operators and handle their reads and writes."""
