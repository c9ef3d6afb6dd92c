"""ridgeline: Spark-native batch and streaming jobs for car-listing clickstreams and text collections.

The package is organised by layer:

* ``sources``   -- readers for the raw inputs (tab-separated click logs, CSV view files, text lines,
                   key/value containers) and writers for the text, CSV and container outputs.
* ``functions`` -- column-level building blocks (tokenisers, Java string hash, reproducible sampling,
                   moment statistics, tolerant parsing of text fields).
* ``operators`` -- DataFrame -> DataFrame operators (parsing, sessions, classification, statistics,
                   inverted indexes, joins, graph and model fits).
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)`` that read the input tables, run the
                   operators and, where the job delivers files, write them.
* ``streaming`` -- Structured Streaming versions of the jobs that must stay current as input arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
