"""wordloom: Spark jobs for text corpora, movie/cast joins, editor command logs
and producer message streams."""

__version__ = "0.1.0"
