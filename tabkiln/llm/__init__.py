"""Text corpus preparation for language-model training. Nothing else in tabkiln depends on this package.

Operators take a DataFrame of documents and append output columns. Existing columns pass through unchanged unless
they share a name with an output column, in which case they are overwritten. Empty input produces empty output.
"""
