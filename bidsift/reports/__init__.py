"""Analytical reports, exposed as functions that take ``(spark, data_dir)`` and keyword options.

``data_dir`` is a published release or a raw snapshot (slower). Drill-down reports cover all vendors,
organisations or states unless one is specified. Every ranking ends with a unique tie-breaker,
so results are deterministic.
"""
