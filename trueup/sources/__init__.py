"""Table schemas, loaders and report sinks."""

from trueup.sources.schemas import SCHEMAS
from trueup.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
