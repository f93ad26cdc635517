"""attrition: clean a dirty table of layoff events and explore it, on Spark.

The library turns a raw, hand-collected table of company layoffs into a clean
table (duplicates removed regardless of case and accents, text and dates
standardized, missing industries filled from the same company's other rows)
and runs the exploratory reports a data team asks of it: grouped totals,
calendar breakdowns, running totals and yearly rankings.  It also keeps a
clean table current from a feed of arriving, revised reports, in batch and as
a Structured Streaming job.

Everything is expressed with DataFrame operations so that Catalyst plans it
and the work is spread over the cluster; see the subpackages:

* :mod:`attrition.functions` -- column expressions (case- and accent-blind text tests,
  strict date parsing, calendar labels);
* :mod:`attrition.sources` -- declared schemas, checked reads, table sinks;
* :mod:`attrition.operators` -- numbering and deduplication, clean-up steps,
  grouped totals, rankings, feed handling, approximate summaries;
* :mod:`attrition.plans` -- the cleaning plan and the jobs built on it;
* :mod:`attrition.streaming` -- streaming jobs over the arriving feed.
"""

__version__ = "0.1.0"
