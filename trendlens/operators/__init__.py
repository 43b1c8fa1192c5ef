"""Table-to-table steps: sentiment scoring, joins, reports, graph analytics, models, summaries."""
