"""trendlens: trend analytics for online music discussion, written as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (text cleaning, song and artist extraction, keyword tagging,
  engagement labels and scores, permalink normalisation).
- ``sources``: readers with declared schemas, current-record selection, listing collection,
  comment-tree flattening and stage-table CSV exchange.
- ``operators``: table-to-table steps (sentiment scoring, joins, report tables, the interaction
  graph and its centralities, engagement classifiers, activity summaries).
- ``plans``: end-to-end jobs that chain the operators and write stage tables, plus one runner per
  job that reads a folder of tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
