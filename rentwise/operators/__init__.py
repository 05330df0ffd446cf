"""Fitted operators and reports over listing tables.

Modules:

* ``stats`` - column selection by type, long-format values, exact and
  approximate quantiles, skewness, most frequent values.
* ``profiling`` - schema, describe, skew, histogram, missing-value and
  value-count reports.
* ``cleaning`` - range repair, clipping, imputation, log transform and
  standardisation as estimator / model pairs.
* ``encoding`` - rare-level merging, one-hot, label, binary, target and
  frequency encodings and the two automatic encoding policies.
* ``reports`` - price reports by tier, distance band, amenity and host type.
* ``models`` - train / validation split, tree ensembles, metrics and importances.
* ``nearest`` - the nearest rows of another table, by distance on the globe.
"""
