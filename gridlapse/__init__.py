"""County-day analytics of power outages, weather and storms on Apache Spark."""

from gridlapse.config import TEXAS, State, Study
from gridlapse.plans.datasets import Datasets
from gridlapse.sources.inputs import RawFolder, TableFolder
from gridlapse.sources.store import Delivery, StoredTable

__all__ = [
    "TEXAS",
    "Datasets",
    "Delivery",
    "RawFolder",
    "State",
    "StoredTable",
    "Study",
    "TableFolder",
]
