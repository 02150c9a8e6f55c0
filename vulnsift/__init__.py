"""vulnsift: find likely security weaknesses in large collections of Python source code with Spark.

The package turns staged repository checkouts, downloaded archives, API request logs and a
labelled training corpus into DataFrames; cleans and labels code; fits TF-IDF features and a
random-forest classifier with MLlib; scores every file of many repositories in one job; and
reports findings, risk tiers and service metrics.

Layout:

* ``functions``: column expressions (decoding, cleaning, tokenising, URL and formatting rules).
* ``sources``: readers and writers (tables, folder trees, ZIP archives, CSV, JSON, keyed tables).
* ``operators``: DataFrame to DataFrame steps (current files, splits, features, model, metrics,
  findings, sketches, near duplicates).
* ``plans``: end-to-end jobs that take ``(spark, base_dir)`` and return a DataFrame.
* ``streaming``: Structured Streaming versions of the request and staging jobs.
"""

__version__ = "0.1.0"
