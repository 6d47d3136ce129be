"""shelfspark: catalog analytics for book and archive records on Spark DataFrames.

The library turns raw search responses from a book library service and a document
archive into a typed catalog of seven tables, checks the catalog's integrity, links
books to archive documents by title, answers relational and graph-shaped questions
over it, and ranks documents with full-text search. Every operation is a function
from DataFrames (or a catalog folder) to DataFrames, so Spark plans, partitions and
shuffles the work.
"""

from shelfspark.catalog import Catalog, load_catalog

__all__ = ["Catalog", "load_catalog"]
__version__ = "0.1.0"
