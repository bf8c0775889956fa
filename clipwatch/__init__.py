"""Find short known clips, such as jingles and adverts, in recorded and live audio with Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
