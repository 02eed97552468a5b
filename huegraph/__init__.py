"""huegraph: colour-histogram and graph-component jobs as Spark DataFrame operators.

The library has two halves that share one style: plain functions from
DataFrame to DataFrame built from Spark's built-in expressions, so Catalyst
plans every step and the work stays in the JVM.

* Histograms: per-channel pixel counts, partial histograms that merge,
  nested/flat layouts, text readers and writers, pixel statistics.
* Graphs: minimum-label propagation for a fixed number of rounds, connected
  components to convergence, degree and validation reports, and an edge
  change log applied in batch or as a stream.

Sub-packages:

* ``sources``   - table readers, raw-text parsers and text/table sinks
* ``functions`` - reusable column expressions
* ``operators`` - the DataFrame operators
* ``plans``     - end-to-end jobs of the form ``job(spark, tables_dir)``
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
