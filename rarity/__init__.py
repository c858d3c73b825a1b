"""rarity: what is unusual and what is common in large tables and streams, on Spark.

Three families of jobs, all expressed as DataFrame plans:

* distance-based outliers in the plane, exact and by a grid that separates sure
  outliers from uncertain points (``operators.grid``, ``operators.neighbors``);
* k-center clustering by farthest-first traversal and composable coresets, whose
  radius can set the outlier distance (``operators.kcenter``);
* frequent items of a stream prefix by exact counting, seeded reservoir sampling
  and seeded sticky sampling (``operators.frequent``), in batch and as
  Structured Streaming jobs (``streaming``).

``sources`` turns raw tables and text lines into typed, validated inputs;
``plans`` binds operators to the catalog of point sets, feeds and job runs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
