"""inkframe: handwritten-name recognition data work as Spark DataFrame operators.

The package cleans and profiles label manifests, decodes and preprocesses scanned
word images, decodes and scores recogniser output (CTC), trains small sequence
recognisers across a cluster, rebuilds pen drawings from event streams and
compares recognisers with accuracy, confusion and similarity reports.

Layout:

- ``sources``    readers and writers for manifests, prediction tables, image files.
- ``functions``  Column-level helpers (label encoding, similarity, binning).
- ``operators``  ``DataFrame -> DataFrame`` building blocks.
- ``imaging``    per-image NumPy kernels run inside Arrow batches.
- ``training``   CTC loss and the recogniser networks trained shard by shard.
- ``plans``      end-to-end jobs taking ``(spark, tables_dir)``.
- ``streaming``  Structured Streaming versions of the folder and pen jobs.
"""

__version__ = "0.1.0"
