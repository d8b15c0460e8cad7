"""DataFrame-to-DataFrame operators for corpora, joins, command logs and sessions."""
