"""Column expressions shared by the operators."""

from sectorflow.functions.codes import pad_code, parse_amount, strip_all
from sectorflow.functions.weighted import positive_weight, weighted_avg

__all__ = ["pad_code", "parse_amount", "strip_all", "positive_weight", "weighted_avg"]
