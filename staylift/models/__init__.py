"""Distributed, batched training of propensity, outcome and uplift models.

A policy search fits about 150 models on overlapping subsets of the same members. Fitting them
sequentially would scan the data hundreds of thousands of times, so each trainer updates all of its
models in every pass: Spark partitions the members into blocks of bounded size, tasks reduce each
block to partial sums (gradients, histograms or parameters), and Spark aggregates those. Only model
parameters ever leave the executors.
"""

from pyspark import cloudpickle

import staylift

# Pickle functions by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(staylift)
