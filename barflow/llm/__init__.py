"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators follow the same conventions. Null text is treated as an empty string, and text is never truncated.
Empty input produces an empty result with the usual schema. Operators that add columns preserve every input row,
including duplicates, and overwrite input columns of the same name; all other columns pass through unchanged.
"""
