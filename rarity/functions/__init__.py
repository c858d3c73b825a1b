"""Column expressions shared by the operators; all run inside the JVM."""

from rarity.functions.grid import cell_index, cell_side
from rarity.functions.hashing import seeded_uniform
from rarity.functions.numeric import is_finite, normalized_zero, squared_distance

__all__ = ["cell_index", "cell_side", "seeded_uniform", "is_finite", "normalized_zero", "squared_distance"]
