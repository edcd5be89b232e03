"""Data sources and sinks: inboxes, XML files, feeds, the warehouse and export targets."""

from pyspark import cloudpickle

from conferente.sources import documents

cloudpickle.register_pickle_by_value(documents)
