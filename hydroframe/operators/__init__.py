"""DataFrame operators of the water analytics jobs.

``prepare`` cleans and bands the raw tables; ``filters`` holds the filter specs,
dashboard filters, searches and menus; ``metrics``, ``geo``, ``summaries``,
``history``, ``alerts`` and ``quality`` compute the reports; ``ordering``
numbers whole sorted results; ``maintenance`` writes partitioned history and
keyed upserts; ``regions`` clusters sources.
"""
