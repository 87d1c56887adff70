"""Storage layer: input tables, landing files, the warehouse and scratch space."""
