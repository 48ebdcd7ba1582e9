"""Jobs that read tables, apply operators, write the results and log the outcome."""
