"""Load and analyse a medicines catalogue with Apache Spark."""

from officine.jobs.cleanup import clean_up
from officine.jobs.refresh import refresh, refresh_all, start_up
from officine.session import build_session
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.feeds import Delivery
from officine.sources.store import Store, open_catalogue

__all__ = [
    "Archive",
    "Catalogue",
    "Delivery",
    "Store",
    "build_session",
    "clean_up",
    "open_catalogue",
    "refresh",
    "refresh_all",
    "start_up",
]
