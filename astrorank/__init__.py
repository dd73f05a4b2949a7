"""astrorank: route sales leads to the space-travel agents best suited to them, on Spark.

The library turns agent profiles, assignment history and booking outcomes into
per-agent conversion and revenue statistics, scales them into five explainable
sub-scores and ranks every agent for a lead, a table of leads or a stream of
leads.  All work is expressed with the DataFrame API so that Catalyst plans it
and the executors run it; nothing is collected to the driver except scalars.
"""

__version__ = "0.1.0"
