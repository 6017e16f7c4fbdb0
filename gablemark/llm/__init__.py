"""Text preprocessing operators for language model training.

All operators follow the same conventions. They read only their specified columns, so other columns can have any name.
Null text is treated as empty, and text is never truncated. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
