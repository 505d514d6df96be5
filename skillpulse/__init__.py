"""skillpulse: job-market analytics on Spark.

The library turns raw job postings into cleaned vacancies, finds dictionary
skills in their text, scores weekly demand per skill, builds a skill
co-occurrence graph, reports salaries by city and profession, forecasts every
demand series at once and trains demand, salary and profession models with
MLlib.  Every public function takes and returns Spark DataFrames.

Layout:

* ``functions``  column expressions (salary, dates, markup, text, skills, titles)
* ``sources``    readers and writers of the raw, landed and report tables
* ``operators``  DataFrame-to-DataFrame jobs (cleaning, demand, graph, models ...)
* ``plans``      whole jobs that read a folder of tables and run an operator chain
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
