"""DataFrame transformations that do not depend on storage paths or the current time.

Most take `by`, the grouping columns that identify a station; `by=()` treats all rows as one group.
Strings sort by code point, nulls sort last, and a null species or name is treated as a distinct value.

Operators are lazy, except for a few that profile or checkpoint their input to choose a safe query plan.
"""
