"""Election analytics on Spark.

Turns candidate records, candidacies, party labels, election context and the
archived social-media posts of candidates' accounts into validated tables,
per-candidacy engagement features, profiles and tree-based winner models.

Sub-packages:

* ``functions``  column expressions (typing CSV text, dates, text, rounding)
* ``sources``    readers and writers (parquet tables, delimited text, JSON
                 archives, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a folder of raw tables
* ``streaming``  Structured Streaming ingestion of landed API pages
"""

__version__ = "0.1.0"
