"""Operators that prepare text corpora for training language models.

This subpackage is standalone: it uses the library's general helpers, and nothing else imports it.
`queries` applies each operator to a directory of tables.
"""

from pyspark import cloudpickle

import staylift

# Pickle functions by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(staylift)
