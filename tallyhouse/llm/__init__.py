"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and sharding.

Operators take and return DataFrames. Unless documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and a very long text is processed whole in a single task.
- Nulls in other columns pass through, and duplicate rows each produce their own, identical result.
- Empty input produces an empty DataFrame with the usual schema.
- Extra columns are preserved, unless one has the same name as an output column, which overwrites it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
