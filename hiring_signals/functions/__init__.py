"""Column functions: each takes and returns a Column, so they compose into any plan."""
