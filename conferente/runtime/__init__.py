"""Shared Spark runtime utilities: sessions, scratch storage, file access and concurrency."""

from pyspark import cloudpickle

from conferente.runtime import task_files

cloudpickle.register_pickle_by_value(task_files)
