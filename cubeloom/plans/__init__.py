"""Logical plan building blocks: cube definitions, measures, conditions and cuboid lattices."""
