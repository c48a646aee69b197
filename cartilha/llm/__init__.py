"""Operators that turn raw documents, pages and conversations into training data for language models.

All operators follow these conventions and document any other edge cases individually:

- Null text is treated as empty, and an empty input produces an empty result with the usual schema.
- Texts are never truncated. Spans are zero-based code point offsets with an exclusive end.
- Output columns overwrite input columns of the same name. Unrelated columns do not affect an operator.
- Intermediate results are written to `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
