"""Jobs: each function takes (spark, folder of input tables) and returns a DataFrame.

The functions wire the operators to the input tables of one folder; the operators
themselves take DataFrames and know nothing about where the data lives.
"""
