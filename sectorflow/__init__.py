"""sectorflow: product-level trade and tariffs rolled up to economic sectors on Spark.

The library turns bilateral trade at HS6 product level, tariff schedules and
classification crosswalks into sector-level trade values and trade-weighted
tariff rates.  Every operator is a function from DataFrames to a DataFrame,
built from Spark's own expressions so that Catalyst plans and runs it.

Subpackages:

* ``sources``   -- declared schemas, readers, writers and the SQL catalog.
* ``functions`` -- column expressions shared by operators (code padding,
  weighted averages).
* ``operators`` -- cleaning, rate attachment, crosswalk, roll-up and
  data-quality operators.
* ``plans``     -- composed pipelines: the sector roll-up, the sector report,
  comparison reports and SQL access.
* ``streaming`` -- incremental ingestion of raw trade lines.
* ``jobs``      -- ready-made jobs that read a folder of input tables and run
  one named analysis each.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
