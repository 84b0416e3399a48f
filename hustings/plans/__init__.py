"""End-to-end jobs over a source folder of raw tables.

Each job takes the session and the folder holding the raw tables
(``<table>.parquet``), and, where it writes, an output folder.  Without an
output folder a job writes to a fresh folder below the shared folder named
by ``spark.checkpoint.dir`` (see :mod:`hustings.session`).
"""
