"""Structured Streaming jobs that keep warehouse tables up to date.

These jobs do not set watermarks: late data is never dropped, and a table's final contents do not
depend on micro-batch boundaries or restarts. Each ``start_*`` function returns its active
queries. By default, the queries process all available data and then stop; see ``runner``.
"""
