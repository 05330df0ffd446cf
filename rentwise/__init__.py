"""rentwise: short-term rental listing analytics and price models on Spark.

The package turns raw listing tables into cleaned numeric matrices, encoded
category features, price reports and tree-ensemble price models. Everything is
written against the DataFrame API and Spark ML so that each step runs
distributed: fits are aggregate jobs with small, bounded results, and
transforms are lazy column expressions.

Sub-packages:

* ``functions`` - column expressions (price parsing, dates, distance, amenities,
  property type splitting, tiers).
* ``sources`` - table reading, CSV reading and writing, scratch locations.
* ``operators`` - fitted operators: profiling, cleaning, encoding, reports and
  models.
* ``plans`` - end-to-end jobs, one function per job taking a session and a data
  folder.
* ``streaming`` - applying fitted transforms to newly arriving listing files.
"""

__version__ = "0.1.0"
