"""Column-level building blocks: predicates, date arithmetic and model maths."""
