"""featureprep: machine-learning data preparation as Spark jobs.

The package reads and writes TFRecord files of ``tf.train.Example`` records,
profiles features and infers schemas, learns frequency-ranked vocabularies on a
training split and applies them unchanged to other data, batches and splits
examples, and scores, evaluates and trains small dense and residual
classifiers.  Every job is a Spark DataFrame plan; Python runs inside tasks
only for the record codec and the matrix math.

Subpackages:

* ``functions`` - column rules and small per-batch kernels (token validity,
  FarmHash, CRC-32C, Example wire format, network layers).
* ``sources`` - table loading, record framing and the ``tfrecord`` data source.
* ``operators`` - reusable DataFrame operators (vocabulary, profiling,
  batching, scoring, training).
* ``plans`` - end-to-end jobs built from the operators, each a function of
  ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
