"""riskloom: credit-risk scoring of mobile-money transactions on Spark.

The package profiles and cleans payment transactions, builds per-transaction
model features, derives a proxy high-risk label by clustering customers on
recency, frequency and monetary value, trains and compares classifiers, and
scores requests in batch or as a stream.

Layout:

* ``sources``   -- typed readers and writers (transactions, CSV extracts, requests).
* ``functions`` -- reusable column expressions and distributed helpers
  (exact ranks and quantiles, missing-value handling, time parsing).
* ``operators`` -- DataFrame-in, DataFrame-out operators grouped by topic.
* ``plans``     -- the jobs that chain operators over a data folder.
* ``streaming`` -- the continuous scoring job.
"""

__version__ = "0.1.0"
