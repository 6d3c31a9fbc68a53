"""visbag: bag-of-visual-words image analytics on Spark.

The package turns landed image files and stored keypoints into visual-word
histograms, and classifies, clusters and compares those histograms with
Spark SQL and Spark ML. Every public function takes and returns DataFrames
(or small model objects) so that the work stays distributed.

Subpackages:

* ``sources``   – readers and writers: image files, histogram text lines,
                  parquet tables.
* ``functions`` – reusable column expressions (hashing, vector maths, paths,
                  number formatting).
* ``operators`` – DataFrame operators: labels, splits, nearest-centroid
                  assignment, histograms, classifiers, clustering, metrics,
                  similarity search, keypoint extraction.
* ``plans``     – end-to-end jobs that read a folder of tables and return a
                  result DataFrame.
* ``streaming`` – Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
