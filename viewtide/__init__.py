"""Windowed analytics for e-commerce events and text streams, built on Spark.

``functions`` contains column expressions and ``operators`` contains reusable DataFrame
transformations. ``sources`` and ``storage`` read and write data. Jobs are defined in ``plans``
(batch), ``streaming`` and ``models``.
"""

__version__ = "0.2.0"
