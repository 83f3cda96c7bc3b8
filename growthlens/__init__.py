"""Growth analytics for subscription apps, as Spark DataFrame jobs.

From install funnels, payment attempts, trial summaries, ad spend and app
events the package computes conversion funnels, channel and campaign
performance, revenue and payment health, A/B experiment results, and trial
cohort conversion and retention.  Every operator is a function from
DataFrames to a DataFrame built only from Spark column expressions, so
Catalyst plans it and it runs unchanged from a laptop to a large cluster.

Layout:

* ``sources``    readers with declared schemas, result-folder readers, snapshots
* ``functions``  column helpers: exact rounding, weeks and months, arm parsing,
                 statistics, display labels
* ``operators``  the reports and metrics, grouped by domain
* ``plans``      jobs that read the tables from a folder and run an operator
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
