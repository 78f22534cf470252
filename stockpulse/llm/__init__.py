"""Preparation of text corpora for training language models.

Python code that these operators run inside tasks travels with the tasks, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
