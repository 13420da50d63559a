"""Import, store and analyse syslog files with Apache Spark."""

import sys

from pyspark import cloudpickle

from logloom.operators.views import message_view, register_views, stats_view
from logloom.session import build_session
from logloom.settings import ImportSettings
from logloom.sources.log_folder import LogFolder
from logloom.sources.store import Snapshot, Store
from logloom.streaming.watcher import watch_directory

__all__ = [
    "ImportSettings",
    "LogFolder",
    "Snapshot",
    "Store",
    "build_session",
    "message_view",
    "register_views",
    "stats_view",
    "watch_directory",
]

# Pickle the few executor-side functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
