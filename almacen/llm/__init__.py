"""Operations on text corpora used to train language models, as Spark jobs.

Every module holds one operator on DataFrames and the job that applies it to
the tables of a folder.
"""
