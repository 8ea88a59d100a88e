"""Pure DataFrame transforms: keys, dimensions, history, facts, ingest, audits, reports."""
