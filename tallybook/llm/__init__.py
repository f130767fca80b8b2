"""Training corpus preparation: filtering, deduplication, mixing, scoring and encoding.

Nothing else in the library imports this package.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows are processed
independently, empty input produces empty output, and an added column replaces any input column
with the same name.
"""
