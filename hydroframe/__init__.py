"""hydroframe: Spark DataFrame jobs for water-resource analytics.

The library loads five operational tables (water sources, groundwater
assessments, rainfall reports, quality stations and an alert feed), cleans
their text measures, bands them into risk, stress and rainfall classes,
filters and searches them, and computes KPIs, distributions, trends, map
summaries, alert reports and history maintenance jobs.  Every operator is a
function from DataFrames to DataFrames built from Spark built-in expressions,
so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
