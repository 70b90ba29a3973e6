"""foldwise: leakage-safe feature engineering, validation and model evaluation on Spark.

The package is organised by role:

* ``functions`` - column-level building blocks (seeded hashing, distributed
  prefix sums, exact grouped AUC, lookups with defaults).
* ``sources`` - typed readers and writers: the input tables, word-vector text,
  the fold store, the prediction store, the run log and submission files.
* ``operators`` - DataFrame -> DataFrame operators grouped by domain
  (splits, numeric, encoders, events, timeseries, text, vectorize,
  profiling, metrics, ensemble, diagnostics, selection, model_features,
  training).
* ``plans`` - end-to-end jobs that read a data folder and run operators
  with the parameters a modelling team uses.
* ``streaming`` - Structured Streaming jobs that keep running results
  (candles, essay progress, prediction upserts, best runs).
"""

__version__ = "0.1.0"
