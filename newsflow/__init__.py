"""newsflow: news ingestion, cleansing and classification as Spark jobs.

Feeds, topic messages and CSV archives become one deduplicated article table with
a canonical category taxonomy; article text is cleaned, weighted by TF-IDF and used
to train, compare and apply multiclass classifiers. Every step is a DataFrame
transformation, a Structured Streaming query or an MLlib fit, so that the same code
runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  -- ``Column -> Column`` helpers (strings, times, ids, text).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (cleansing, features, models).
* ``sources``    -- readers and writers (CSV, topic folders, model store).
* ``streaming``  -- Structured Streaming jobs (ingest, running counts, scoring).
* ``plans``      -- end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
