"""roadmart: a PySpark engine for a road-fatality data warehouse.

It cleans published crash and fatality sheets, keeps the latest release of
each crash, builds a star schema with reproducible surrogate keys, checks its
integrity, answers cube, rollup and per-capita rate reports, and mines
association rules that predict the road-user type.
"""

__version__ = "0.1.0"
