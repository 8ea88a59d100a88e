"""Jobs that chain the operators and write tables, and the named queries."""
