"""Operators that turn a text corpus into training data.

Quality and language classifiers, near-duplicate removal, benchmark
decontamination, packing, sharding, chat formatting, URL filters, web archives
and nearest-neighbour search. Every operator takes and returns DataFrames;
`queries` applies each of them to a folder of input tables.
"""
