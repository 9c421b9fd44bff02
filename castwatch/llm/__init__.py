"""Operations of a training-data pipeline: scoring, cleaning, deduplication, tokenizing and sharding of documents.

Every operator takes DataFrames and column names and returns DataFrames; ``queries`` applies each to
the tables of a folder.
"""
