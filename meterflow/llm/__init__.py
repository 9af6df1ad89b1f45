"""Text corpus preparation for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a folder of corpus tables.
"""
