"""Evidence integration and target-disease scoring on Spark.

The package turns raw provider evidence, ontology graphs, clinical reports and
molecule records into validated evidence, yearly association scores with a
novelty signal, and entity datasets. Every job is a function from DataFrames to
DataFrames; jobs that read a release folder take ``(spark, base_path)``.

Layout:

- ``sources``: readers and writers at the edges (Parquet, delimited text, JSON
  lines, sorted TSV exports).
- ``functions``: column expressions (scores, years, identifiers, text rules).
- ``operators``: generic DataFrame operators (quality flags, transitive
  closure, per-group top-k, year spines and novelty).
- ``plans``: the domain jobs (evidence validation, associations, ontology,
  clinical reports, drugs, targets, gene burden, release views).
- ``streaming``: incremental evidence validation with Structured Streaming.
"""

__version__ = "0.1.0"
