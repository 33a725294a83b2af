"""Training-data operators: quality, toxicity, mixing, tokens, packing and duplicates.

Every module holds one operator.  Its general function takes a DataFrame and
parameters; the thin ``*_query`` function beside it reads the tables below a
root folder and returns the published columns.
"""
