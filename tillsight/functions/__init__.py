"""Column-level building blocks: labels, exact rounding rules and quantiles."""
