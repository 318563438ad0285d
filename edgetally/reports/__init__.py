"""Reports for CDN operators, implemented as DataFrame transformations.

By convention, a ``requests`` argument is the output of ``normalize``, and a ``logs`` argument
holds typed log rows before normalization.
"""
