"""Look up a job by name: every job is a function (spark, tables_folder) -> DataFrame
named after what it computes, in one of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from songmood.plans import catalog_jobs, chart_jobs, corpus_jobs, graph_jobs, playlist_jobs
from songmood.streaming import listing_delay, playlists, releases, song_index, song_versions

JOB_MODULES = (chart_jobs, catalog_jobs, corpus_jobs, playlist_jobs, graph_jobs, releases, playlists, song_index, song_versions, listing_delay)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise KeyError(f"no job named {name!r}")
