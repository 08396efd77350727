"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

All operators select input columns by name and ignore the rest. Null text is treated as an empty
string. Rows with a null id are dropped because results cannot reference them. Rows that share an
id are assumed to be duplicates. Empty input produces empty output.
"""
