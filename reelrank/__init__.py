"""reelrank: film-rating ingest and matrix-factorisation recommendations on Spark.

The package turns zipped rating releases into typed catalogue and rating
tables, trains and stores a factor model, and ranks catalogue titles for
users. Every job is a chain of DataFrame operations; Python runs inside
Spark tasks only where a zip, a CSV record or a block of factor vectors has
to be handled as a whole.

Sub-packages:

* ``sources``   - table storage with atomic replacement, release archives,
  staged CSV files and their exact record parser.
* ``functions`` - column expressions shared by the jobs (genre split, paths).
* ``operators`` - blocked factor scoring, ranking, data-quality checks,
  model training and rating-feed merges.
* ``plans``     - ready jobs that read the input tables from a folder and
  return the result DataFrame.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
