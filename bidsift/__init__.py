"""Public-procurement analytics on PySpark.

Transforms scraped contract awards and tender notices into a deduplicated star schema with red flags,
and reports on buyers, vendors and competition. Flags and matches are statistical indicators for
further review, never findings of wrongdoing.
"""

__version__ = "0.1.0"
