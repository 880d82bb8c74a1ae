"""Analytics operators, implemented as DataFrame transformations.

Raw exports are parsed once, by ``reviews.decode_reviews`` and ``businesses.cast_business_columns``.
The other operators accept their output, or any table with the required columns. Unless an operator
documents otherwise, rows are not deduplicated, null keys form their own group, and ties are broken
by ascending key, nulls first.
"""
