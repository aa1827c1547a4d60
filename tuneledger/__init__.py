"""Sales and customer analytics for a digital music store, on Spark.

Reports are lazy DataFrame functions over a :class:`~tuneledger.sources.store.Store`
(the nine store tables); :mod:`tuneledger.jobs` binds each to a source folder.
"""

from tuneledger.sources.store import Store, open_store

__all__ = ["Store", "open_store"]
