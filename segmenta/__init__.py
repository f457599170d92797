"""segmenta: segment, classify and audit wide numeric tables on Spark.

The library turns a catalogue of wide product rows (dozens of sparse numeric
measurements per row) into clean feature marts, groups the rows with k-means,
trains a multinomial classifier on the resulting labels, fits per-class linear
regressions and reports quality metrics, all as ordinary Spark DataFrames.

Layout:

* ``sources``    reading and writing tables (Parquet, delimited text, catalog, JDBC)
* ``functions``  column expressions (barcodes, value parsing, vectors, text keys)
* ``operators``  DataFrame -> DataFrame building blocks (versions, edits, profiles,
                 clustering, classification, metrics, regression, quality checks)
* ``plans``      named jobs and reports that read a folder of tables
* ``streaming``  Structured Streaming jobs over the field-edit feed
"""

from segmenta.spec import FeatureSpec

__all__ = ["FeatureSpec"]
