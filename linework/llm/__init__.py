"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; Spark
partitions and shuffles the work, numpy kernels run inside the tasks.
"""
