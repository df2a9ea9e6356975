"""quarry: applied data-science jobs expressed as Spark DataFrame plans.

Subpackages:

- ``sources``   readers and writers (parquet tables, lenient JSON lines, CSV, versioned tables)
- ``functions`` column-level helpers (date parsing, tokenising, seeded hashing, bucketing)
- ``operators`` DataFrame-to-DataFrame building blocks (profiling, sampling, features,
  text, recommendation, metrics, model selection, clustering, projections, decision
  processes, candidate scoring)
- ``plans``     end-to-end jobs over named tables, one function per job
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
