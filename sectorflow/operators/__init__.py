"""DataFrame-to-DataFrame operators: cleaning, rates, crosswalks, roll-ups and checks."""

from sectorflow.operators import cleaning, crosswalk, dimensions, quality, rollup, tariffs

__all__ = ["cleaning", "crosswalk", "dimensions", "quality", "rollup", "tariffs"]
