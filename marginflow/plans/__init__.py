"""Query jobs over a folder of input tables, and multi-section plans that write results."""
