import sys

from pyspark import cloudpickle

# Pickle test-defined models by value, like the library code, so executors need not import them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
