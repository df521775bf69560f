"""Reading the raw sources and storing the job's tables."""

from lineledger.sources.tables import SOURCE_TABLES, Sources, read_shards
from lineledger.sources.store import TableStore, workspace_root

__all__ = ["SOURCE_TABLES", "Sources", "read_shards", "TableStore", "workspace_root"]
